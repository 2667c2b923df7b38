"""Example texts used to train the licence classifier and to confirm its predictions by template matching."""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import cycle
from typing import NamedTuple

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# Templates for granting a named licence.
GRANTS = (
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "available under {}",
    "published under {}",
    "provided under {}",
    "under the terms of {}",
    "subject to the terms of {}",
    "license: {}",
)
# Prefixes that negate a grant, and templates that mention a licence without granting it.
NEGATIONS = ("not", "no longer", "not", "never", "not", "cannot be", "isn't")
MENTIONS = (
    "not covered by {}",
    "compatible with {}",
    "incompatible with {}",
    "unlike {}",
    "what is {}?",
    "an article about {}",
)

# Common licence names by family, phrased to fit the grant templates.
NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "ISC": ("the ISC License", "ISC"),
    "Apache": (
        "the Apache License",
        "the Apache 2.0 License",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "BSD",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "the LGPL",
        "LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPL",
    ),
    "GFDL": ("the GNU Free Documentation License", "the GNU FDL", "GFDL"),
    "MPL": ("the Mozilla Public License", "the MPL", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0",
        "the Creative Commons Attribution License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike",
        "the Creative Commons Attribution-ShareAlike",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
        "the Creative Commons Attribution-NonCommercial",
        "a Creative Commons Attribution-NonCommercial-ShareAlike",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives",
        "the Creative Commons Attribution-NoDerivatives",
    ),
    "public-domain": ("CC0", "CC0-1.0", "the Unlicense", "Unlicense"),
}

# SPDX identifier prefixes by family.
IDENTIFIERS = {
    "MIT": "MIT",
    "ISC": "ISC",
    "Apache": "Apache",
    "BSD": "BSD",
    "GPL": "GPL",
    "LGPL": "LGPL",
    "AGPL": "AGPL",
    "GFDL": "GFDL",
    "MPL": "MPL",
    "CC-BY": "CC-BY-4.0",
    "CC-BY-SA": "CC-BY-SA",
    "CC-BY-NC": "CC-BY-NC",
    "CC-BY-ND": "CC-BY-ND",
    "public-domain": "CC0",
}

# Characteristic phrases from public licence texts and proprietary notices.
PHRASES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included",
    ),
    "Apache": (
        "www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms",
        "Redistributions of source code must retain the above copyright",
        "governed by a BSD-style license",
    ),
    "GPL": ("a copy of the GNU General Public License",),
    "LGPL": ("a copy of the GNU Lesser General Public License",),
    "AGPL": ("a copy of the GNU Affero General Public License",),
    "MPL": ("If a copy of the MPL was not distributed",),
    "public-domain": (
        "free and unencumbered software",
        "released into the public domain",
        "dedicated to the public domain",
        "work is in the public domain",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
    ),
}

# Boilerplate that can precede or follow a notice without indicating its family.
OPENINGS = (
    "",
    "This work is",
    "This software is",
    "This library is",
    "The code is",
    "Unless noted, all content here is",
    "Copyright (c) 2020 The Authors.",
)
CLOSINGS = (
    "",
    "version 2.0",
    "version 3",
    "4.0 International License",
    "See the LICENSE file for details.",
    "You may not use this file except in compliance with it.",
    "or, at your option, any later version.",
)
# An open licence notice may be preceded by "All rights reserved".
RESERVATIONS = ("", "", "", "", "", "All rights reserved.")
# Common words from several languages that also occur in notices.
NOISE_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "is",
    "a",
    "an",
    "by",
    "this",
    "that",
    "with",
    "for",
    "or",
    "be",
    "all",
    "no",
    "not",
    "it",
    "you",
    "what",
    "about",
    "mit",
    "nd",
    "sa",
    "los",
)

# Synthetic sentences that resemble notices but do not grant a known licence.
HARD_NEGATIVE_TEXTS = (
    "She renewed her driving license at the public office.",
    "The general public has a copy of the report.",
    "The Apache server is under heavy load.",
    "He studied at MIT under the new terms.",
    "In terms of MIT admissions, nothing has changed.",
    "MIT licensed the patent to a young company.",
    "BSD is a family of operating systems.",
    "All seats are reserved for the general public.",
    "Human rights belong to all.",
    "The creative work of the House of Commons.",
    "Licensed under the laws of the state.",
    "Released under the Example License.",
    "Distributed under the terms of the contract.",
    "The domain is available under a new name.",
    "Send a copy by mail and cc the authors.",
    "SPDX-License-Identifier: Other",
)


class LicenceExample(NamedTuple):
    """A labelled text. ``composed`` examples share their parts with many others, so they can safely be held out."""

    family: str
    text: str
    composed: bool = False


def build_examples() -> list[LicenceExample]:
    licences = [(family, name) for family, names in NAMES.items() for name in names]
    titles = [
        (family, name.removeprefix("the "))
        for family, name in licences
        if name.endswith(" License")
    ]
    grants = [
        LicenceExample(family, grant.format(name), True)
        for family, name in licences
        for grant in GRANTS
    ]
    return [
        *grants,
        *[
            LicenceExample(UNKNOWN, f"{negation} {grant.text}", True)
            for negation, grant in zip(cycle(NEGATIONS), grants)
        ],
        *[
            LicenceExample(UNKNOWN, mention.format(name), True)
            for _, name in licences
            for mention in MENTIONS
        ],
        *[
            LicenceExample(family, f"is {name} licensed")
            for family, name in licences
            if " " not in name
        ],
        *[LicenceExample(*title) for title in titles],
        *[
            LicenceExample(family, f"SPDX-License-Identifier: {prefix}")
            for family, prefix in IDENTIFIERS.items()
        ],
        *[
            LicenceExample(family, phrase)
            for family, phrases in PHRASES.items()
            for phrase in phrases
        ],
        *[LicenceExample(UNKNOWN, sentence) for sentence in HARD_NEGATIVE_TEXTS],
        *get_licence_passages(),
    ]


def get_licence_passages() -> list[LicenceExample]:
    """Load the bundled public licence passages, one example per paragraph."""
    text = (files(__package__) / "licence_passages.txt").read_text(encoding="utf-8")
    sections = [
        section.strip().split("\n\n")
        for section in re.split(r"^== ", text, flags=re.MULTILINE)[1:]
    ]
    return [
        LicenceExample(family, paragraph)
        for family, *paragraphs in sections
        for paragraph in paragraphs
    ]
