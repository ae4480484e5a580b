"""DuckDB SQL reference implementations of the sales queries, used for expected results in tests."""

# DuckDB JSON paths return the first match for duplicate keys, so objects are unnested into members.
FEED = """responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           status IS NOT DISTINCT FROM 200 AND json_type(document) IS NOT DISTINCT FROM 'ARRAY' AS is_array,
           CASE WHEN is_array THEN json_array_length(document)::BIGINT END AS length,
           response_id = max(response_id) OVER (PARTITION BY sale_date, page) AS is_last,
           response_id = min(response_id) OVER (PARTITION BY sale_date, page) AS is_first,
           CASE WHEN status = 404 THEN 'missing' WHEN status IS DISTINCT FROM 200 THEN 'error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json(document)::VARCHAR IN ('[]', '{}', '""', 'null', 'false')
                  OR try_cast(json(document)::VARCHAR AS DOUBLE) = 0 THEN 'empty' END AS stop_reason
    FROM sale_feed),
elements AS (
    SELECT response_id, item.key::INT + 1 AS record_no, item.value AS element, item.type AS element_type
    FROM (FROM responses WHERE is_array) arrays, json_each(arrays.document) item),
members AS (
    SELECT response_id, record_no, member.key AS name, member.type, member.value ->> '$' AS text
    FROM (FROM elements WHERE element_type = 'OBJECT') objects, json_each(objects.element) member
    QUALIFY row_number() OVER (PARTITION BY response_id, record_no, member.key ORDER BY member.id DESC) = 1),
typed AS (
    SELECT response_id, record_no, map(list(name), list(text)) AS texts,
           map(list(name), list(CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'NULL' THEN 'null'
                                     WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer' ELSE 'other' END)) AS kinds
    FROM members GROUP BY 1, 2),
records AS (
    SELECT response_id, sale_date, page, is_last, record_no, texts, kinds,
           texts['client'] AS client, texts['purchase_date'] AS purchase_date, texts['product'] AS product,
           try_cast(texts['price'] AS INT) AS price,
           CASE WHEN element_type <> 'OBJECT' THEN NULL
                WHEN kinds['client'] IS DISTINCT FROM 'string' THEN 'client'
                WHEN kinds['purchase_date'] IS DISTINCT FROM 'string' THEN 'purchase_date'
                WHEN kinds['product'] IS DISTINCT FROM 'string' THEN 'product'
                WHEN kinds['price'] IS DISTINCT FROM 'integer' OR price IS NULL THEN 'price' END AS field_name,
           element_type = 'OBJECT' AND field_name IS NULL AS is_sale
    FROM elements JOIN responses USING (response_id) LEFT JOIN typed USING (response_id, record_no)),
sales AS (FROM records WHERE is_last AND is_sale)"""


def extraction(name: str, predicate: str) -> str:
    """Build the ``<name>_stops`` and ``<name>_pages`` CTEs for responses matching ``predicate``."""
    return f"""{name}_stops AS (
    SELECT sale_date, min(page) AS stop_page, arg_min(coalesce(stop_reason, 'missing'), page) AS reason
    FROM (SELECT sale_date, unnest(range(1, count(*) + 2)) AS page FROM sale_feed GROUP BY 1)
    LEFT JOIN (FROM responses WHERE {predicate}) USING (sale_date, page)
    WHERE response_id IS NULL OR stop_reason IS NOT NULL GROUP BY 1),
{name}_pages AS (
    FROM responses JOIN {name}_stops USING (sale_date) WHERE {predicate} AND page >= 1 AND page < stop_page)"""


EXTRACT_SALES = f"""
WITH {FEED}, {extraction("run", "is_last")}
SELECT sale_date, count(page) AS pages_saved, coalesce(sum(length), 0)::BIGINT AS records_saved,
       run_stops.reason AS stop_reason
FROM run_stops LEFT JOIN run_pages USING (sale_date) GROUP BY sale_date, run_stops.reason"""

SALES_DAILY_LOAD = f"""
WITH {FEED}, {extraction("run", "is_last")},
days AS (
    SELECT run_stops.sale_date, count(DISTINCT run_pages.page) AS pages, count(record_no) AS found,
           sum(price) AS total, coalesce(bool_and(coalesce(is_sale, false)), false) AS sound
    FROM run_stops LEFT JOIN run_pages USING (sale_date) LEFT JOIN records USING (response_id) GROUP BY 1)
SELECT sale_date, CASE WHEN pages = 0 THEN 'no_data' WHEN sound THEN 'staged' ELSE 'failed' END AS outcome,
       pages AS pages_saved, if(sound, pages, 0) AS files_converted, if(sound, found, 0) AS records_staged,
       if(sound, total, 0)::BIGINT AS total_price
FROM days"""

SALES_QUARANTINE = f"""
WITH {FEED}
SELECT sale_date, page, 0 AS record_no, if(document IS NULL, 'bad_json', 'not_array') AS reason,
       NULL::VARCHAR AS field_name
FROM responses WHERE is_last AND status = 200 AND NOT is_array
UNION ALL
SELECT sale_date, page, record_no,
       CASE WHEN field_name IS NULL THEN 'not_object' WHEN kinds[field_name] IS NULL THEN 'missing'
            WHEN kinds[field_name] = 'null' THEN 'null'
            WHEN field_name = 'price' AND kinds['price'] = 'integer' THEN 'out_of_range' ELSE 'wrong_type' END,
       field_name
FROM records WHERE is_last AND NOT is_sale"""

SALES_FEED_AUDIT = f"""
WITH {FEED},
gaps AS (
    SELECT sale_date, min(page)::INT AS first_bad_page
    FROM (SELECT sale_date, unnest(range(1, count(*) + 2)) AS page FROM sale_feed GROUP BY 1)
    ANTI JOIN (FROM responses WHERE is_last AND length > 0) USING (sale_date, page) GROUP BY 1)
SELECT sale_date, count(*) AS responses, count(*) FILTER (status IS DISTINCT FROM 200) AS failed_responses,
       count(*) FILTER (is_last AND length > 0) AS good_pages, first_bad_page,
       count(*) FILTER (is_last AND length > 0 AND page > first_bad_page) AS stranded_pages,
       coalesce(sum(length) FILTER (is_last AND page > first_bad_page), 0)::BIGINT AS stranded_records
FROM responses JOIN gaps USING (sale_date) GROUP BY sale_date, first_bad_page"""

SALES_SCHEMA_DRIFT = f"""
WITH {FEED},
counts AS (
    SELECT sale_date, name AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS records
    FROM members JOIN responses USING (response_id) WHERE is_last GROUP BY 1, 2, 3)
SELECT *, field_name IN ('client', 'purchase_date', 'product', 'price') AS in_schema,
       min(sale_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM counts"""

SALES_REVISION_DIFF = f"""
WITH {FEED},
revised AS (
    SELECT sale_date, page, min(response_id) AS before_id, max(response_id) AS after_id
    FROM responses WHERE is_array GROUP BY 1, 2 HAVING count(*) > 1)
SELECT sale_date, page, client, purchase_date, product, price,
       count(*) FILTER (response_id = before_id) AS count_before,
       count(*) FILTER (response_id = after_id) AS count_after
FROM records JOIN revised USING (sale_date, page) WHERE is_sale
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count_before <> count_after"""

SALES_REPEATED_RECORDS = f"""
WITH {FEED}
SELECT client, purchase_date, product, price, count(*) AS copies, count(DISTINCT (sale_date, page)) AS page_count,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM sales GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

SALES_COMPACTION = rf"""
WITH {FEED},
dated AS (
    SELECT *, CASE WHEN regexp_full_match(purchase_date, '(19|2\d)\d\d-\d\d-\d\d')
                   THEN try_cast(purchase_date AS DATE) END AS purchase_day
    FROM sales)
SELECT purchase_day, count(*) AS sale_count, sum(price)::BIGINT AS revenue,
       count(*) FILTER (sale_date > purchase_day) AS late_sales, max(sale_date - purchase_day)::INT AS max_delay_days
FROM dated GROUP BY 1"""

SALES_DAILY_TOP_PRODUCTS = f"""
WITH {FEED}
SELECT sale_date, product, count(*) AS sale_count, sum(price)::BIGINT AS revenue,
       dense_rank() OVER (PARTITION BY sale_date ORDER BY sum(price) DESC) AS revenue_rank,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY sale_date), 0) AS revenue_share
FROM sales GROUP BY 1, 2 QUALIFY revenue_rank <= 5"""

EXACT_VALUE_COUNTS = f"""
WITH {FEED}
SELECT 'client' AS field_name, client AS field_value, count(*) AS sale_count FROM sales GROUP BY 2
UNION ALL SELECT 'product', product, count(*) FROM sales GROUP BY 2"""

SALES_PAGE_ANSWERS = f"""
WITH {FEED}
SELECT sale_date, page, status, stop_reason, coalesce(length, 0)::INT AS records FROM responses WHERE is_last"""

SALES_PAGE_SCAN = f"""
WITH {FEED}, {extraction("run", "is_last")}
SELECT sale_date, page, coalesce(length, 0)::INT AS records FROM run_pages"""

SALES_RAW_FILES = f"""
WITH {FEED}, {extraction("run", "is_last")}
SELECT sale_date, concat('sales_', sale_date, '_', page, '.json') AS file_name, body FROM run_pages"""

SALES_FILE_NAMES = """
SELECT DISTINCT sale_date, page, concat(sale_date, '/sales_', sale_date, '_', page, '.json') AS raw_file,
       replace(raw_file, '.json', '.avro') AS staged_file
FROM sale_feed"""

SALES_RECORDS = f"""
WITH {FEED}
SELECT sale_date, page, client, purchase_date, product, price FROM sales"""

SALES_AVRO_EXPORT = f"""
WITH {FEED}
SELECT sale_date, concat('sales_', sale_date, '_', page, '.avro') AS file_name,
       row_number() OVER (PARTITION BY sale_date, page ORDER BY sales.record_no)::INT AS record_no,
       client, purchase_date, product, price
FROM sales"""

METERED_EXTRACTION = f"""
WITH {FEED}, {extraction("run", "is_last")}
SELECT sale_date, page, status, 'saved' AS outcome, concat('sales_', sale_date, '_', page, '.json') AS file_name
FROM run_pages
UNION ALL
SELECT run_stops.sale_date, stop_page::INT, if(response_id IS NULL, 404, status), reason, NULL
FROM run_stops LEFT JOIN (FROM responses WHERE is_last) answers
ON answers.sale_date = run_stops.sale_date AND page = stop_page"""
