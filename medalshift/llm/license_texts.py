"""Built-in license catalog: texts of short open-source licenses, digests of long ones, and common notices.

Licenses are keyed by SPDX identifier.
"""

from __future__ import annotations

from itertools import product

# Standard text of each license, without its title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
)
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Digests from scan_licenses for the published texts of the long licenses. They depend on the canonicalization rules.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2-only": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3-only": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0-only": "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    "GPL-2.0-only": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0-only": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.0-only": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1-only": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0-only": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "a7dad95978f506c642d3935585e0a33d63e1b2284ee8a87044178d7029154dc4",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}
# Digests for licenses that are often copied only up to "END OF TERMS AND CONDITIONS", without their appendix.
TERMS_DIGESTS = {
    "Apache-2.0": "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
    "GPL-1.0-only": "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1",
    "GPL-2.0-only": "7a0458ed51d60e724cfadc3200b020e3bd9c6637fba52c6a82c59865262eab38",
    "GPL-3.0-only": "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    "LGPL-2.0-only": "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    "LGPL-2.1-only": "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
}

# Standard file headers for the longer licenses.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

ALL_RIGHTS_RESERVED = "All rights reserved."

# The parts of a one-line notice, such as "This work is" "licensed under" "the" "MIT License".
NOTICE_SUBJECTS = (
    "",
    *[
        f"This {work} is"
        for work in (
            "code",
            "content",
            "document",
            "file",
            "project",
            "software",
            "work",
        )
    ],
)
NOTICE_VERBS = (
    "available under",
    "distributed under",
    "licensed under",
    "published under",
    "released under",
)
# The indefinite article is omitted because "a GPL" would collide with "AGPL" once spaces are removed.
NOTICE_ARTICLES = ("", "the", "the terms of the")

GNU_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSE_TYPES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def license_names() -> dict[str, list[str]]:
    """Return the common names of each license, keyed by SPDX identifier."""
    names = {
        "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0",
            "Apache 2.0 License",
        ],
        "BSD-2-Clause": [
            "BSD 2-Clause License",
            "2-Clause BSD License",
            "Simplified BSD License",
        ],
        "BSD-3-Clause": [
            "BSD 3-Clause License",
            "3-Clause BSD License",
            "New BSD License",
        ],
        "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
        "ISC": ["ISC License"],
        "MIT": ["MIT", "MIT License", "MIT License (MIT)"],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
            "MPL 2.0",
        ],
        "Unlicense": ["Unlicense"],
    }
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            version_aliases = {version, version.removesuffix(".0")}
            variants = product(
                (name, family, f"GNU {family}"), ("version", "v", ""), version_aliases
            )
            names[f"{family}-{version}-only"] = base_names = sorted(
                " ".join(parts) for parts in variants
            )
            names[f"{family}-{version}-or-later"] = [
                f"{base_name} or later" for base_name in base_names
            ]
    for cc_type, (version, scope) in product(CC_LICENSE_TYPES, CC_VERSIONS.items()):
        full_name = f"Creative Commons {'-'.join(CC_TERMS[term] for term in cc_type.split('-'))} {version}"
        variants = product(
            ("", "a "),
            (f"CC {cc_type} {version}", full_name, f"{full_name} {scope}"),
            ("", " License"),
        )
        names[f"CC-{cc_type}-{version}"] = ["".join(parts) for parts in variants]
    return names


def notice_prefixes() -> list[str]:
    """Return the phrases that can precede a license name in a one-line notice."""
    return [
        " ".join(parts).strip()
        for parts in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES)
    ] + ["License:"]


def full_license_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for full licenses (with and without titles), headers and SPDX tags."""
    bodies = [
        ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
        ("ISC", f"{ISC_GRANT}, {ISC_CONDITION}. {ISC_DISCLAIMER}"),
        ("MIT", MIT),
    ]
    for n_clauses, bullet in product((2, 3), ("{}.", "*")):
        clauses = [
            f"{bullet.format(number)} {clause}"
            for number, clause in enumerate(BSD_CLAUSES[:n_clauses], 1)
        ]
        bodies.append(
            (
                f"BSD-{n_clauses}-Clause",
                "\n".join([BSD_GRANT, *clauses, BSD_DISCLAIMER]),
            )
        )
    names = license_names()
    titled_bodies = [
        (license_id, f"{article} {title}\n{body}")
        for license_id, body in bodies
        for article, title in product(("", "The"), names[license_id])
    ]
    headers = [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MOZILLA_HEADER)] + [
        (
            f"{family}-{version}-or-later",
            GNU_HEADER.format(name=name, version=version.removesuffix(".0")),
        )
        for family, (name, versions) in GNU_FAMILIES.items()
        for version in versions
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}") for license_id in names
    ]
    return [
        *bodies,
        *titled_bodies,
        *headers,
        *tags,
        ("LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED),
    ]
