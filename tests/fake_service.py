"""A sales service that answers from a dictionary, behind the real HTTP client code."""

import json
import uuid
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from tallyworks.sources.sales_service import HttpSalesService

# Made up for the tests; no service accepts it.
TOKEN = "made-up-token"


def make_sale(client: str = "Ann", price: object = 5, **changes: object) -> dict:
    return {
        "client": client,
        "purchase_date": "2022-08-09",
        "product": "fan",
        "price": price,
        **changes,
    }


def make_fake_service(
    days: dict[str, list], calls: Path | None = None, **settings: object
) -> HttpSalesService:
    """Serve each day's pages: a list of records, the text of a body, or a ``(status, body)`` pair.

    Requests are made in tasks, so each is recorded as a file in the folder ``calls``.
    """

    def transport(
        url: str, token: str, timeout: float
    ) -> tuple[int | None, str | None]:
        if calls:
            (calls / uuid.uuid4().hex).write_text(url)
        if token != TOKEN:
            return 401, None
        query = parse_qs(urlsplit(url).query)
        pages = days.get(query["date"][0], [])
        number = int(query["page"][0])
        page = pages[number - 1] if number <= len(pages) else (404, None)
        return (
            page
            if isinstance(page, tuple)
            else (200, page if isinstance(page, str) else json.dumps(page))
        )

    return HttpSalesService(
        "https://sales.example",
        connections=2,
        backoff_seconds=0,
        transport=transport,
        **settings
    )


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir())
