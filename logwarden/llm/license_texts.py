"""Names and clauses of public licences, and synthetic training examples generated from them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """The names used to cite a licence family, and clauses from its text."""

    names: Sequence[str]
    clauses: Sequence[str] = ()


LICENSE_FAMILIES = {
    "AGPL": LicenseFamily(("GNU Affero General Public License", "AGPL-3.0", "AGPLv3")),
    "Apache": LicenseFamily(
        ("Apache License", "Apache License, Version 2.0", "Apache-2.0"),
        ("You may not use this file except in compliance with the License.",),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("CC BY", "CC BY 4.0", "Creative Commons Attribution 4.0 International")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike")
    ),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL-2.0")),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "LGPLv3")
    ),
    "MIT": LicenseFamily(
        ("MIT License",),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("This is free and unencumbered software released into the public domain.",),
    ),
}

# Templates for citing a licence by name.
_CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under a {} license.",
    "The text is available under the {}, version 2 or later.",
    "Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {}, either version 3 of the License, or (at your option) any later version.",
)
# Names that are cited like licences but belong to no known family.
_OTHER_LICENSE_NAMES = (
    "Customer Agreement",
    "Community License",
    "Open Data Public License",
    "General Terms, Version 2.0",
    "International Treaty 4.0",
)
# Ordinary sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache server logs every request, and the Apache people have lived there for centuries.",
    "A gnu crossed the road during the eclipse.",
    "The general public may apply for a driving license free of charge.",
    "All seats are reserved, and all visitors have equal rights.",
    "The Commons debated creative work and its attribution.",
    "Send it with a cc to the office, or by post.",
    "Mozilla released version 3.0 of its software for BSD systems.",
    "Permission was granted to copy the file for this purpose.",
)


def templates(families: Mapping[str, LicenseFamily]) -> list[tuple[str, str]]:
    """Return a ``(label, text)`` pair for every licence name and clause."""
    return [
        (label, text)
        for label, family in families.items()
        for text in (*family.names, *family.clauses)
    ]


def notices(families: Mapping[str, LicenseFamily]) -> list[tuple[str, str]]:
    """Generate labelled training paragraphs, including hard negatives.

    Each name is formatted with every citation template, and each clause appears once per template.
    """
    return [
        (label, text)
        for label, family in {
            **families,
            UNKNOWN: LicenseFamily(_OTHER_LICENSE_NAMES, _HARD_NEGATIVES),
        }.items()
        for citation in _CITATION_TEMPLATES
        for text in (*map(citation.format, family.names), *family.clauses)
    ]
