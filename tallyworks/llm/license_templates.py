"""Standard notices and names of public licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Excerpts from the license texts and their standard headers.
_NOTICES = [
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("GFDL-1.3", "Free Documentation License, Version 1.3"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("LicenseRef-All-Rights-Reserved", "Alle Rechte vorbehalten"),
    ("LicenseRef-All-Rights-Reserved", "Tous droits réservés"),
    ("LicenseRef-All-Rights-Reserved", "Todos los derechos reservados"),
]

# SPDX identifier, name and version of each GNU license.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]

# Code and name of each Creative Commons license.
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]


def standard_templates() -> list[Template]:
    """Return notice and SPDX tag templates for common software and content licenses."""
    notices = list(_NOTICES)
    for spdx_id, name, version in _GNU:
        header = f"{name} as published by the Free Software Foundation, either version {version}"
        notices += [(spdx_id, f"{name}, version {version}"), (spdx_id, header)]
    for code, name in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            variants = (
                f"CC {code}",
                f"Creative Commons {name}",
                f"creativecommons.org/licenses/{code}",
            )
            notices += [
                (f"CC-{code}-{version}", f"{variant} {version}") for variant in variants
            ]
    spdx_ids = dict.fromkeys(spdx_id for spdx_id, _ in notices)
    notices += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]
    return [Template(*notice) for notice in notices]
