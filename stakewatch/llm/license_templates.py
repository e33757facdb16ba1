"""Default licence texts and statements for licence scanning, keyed by SPDX identifier."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Match strength, weakest first. Many open licences come with a reservation of rights, and legal
# texts mention other licences, so within one file the stronger match takes precedence.
RESERVATION, STATEMENT, LEGAL_TEXT = range(3)


class LicenseTemplate(NamedTuple):
    license: str
    text: str
    strength: int = LEGAL_TEXT


# Common phrasings of a one-line licence notice.
_STATEMENT_FORMATS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This file is distributed under the terms of the {}",
)

_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
}

# Identifier, full name and version of the GNU licences.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# The conditions of Creative Commons licences, and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The texts below are the grant paragraphs of public licences, in their standard wording.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_LEGAL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
    is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
    source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
    any means.""",
}


def default_templates() -> list[LicenseTemplate]:
    names = dict(_LICENSE_NAMES)
    texts = dict(_LEGAL_TEXTS)
    for identifier, name, version in _GNU_LICENSES:
        abbreviation = identifier.partition("-")[0]
        names[identifier] = [
            f"{name}, version {version}",
            f"GNU {abbreviation} v{version}",
        ]
        texts[identifier] = _GNU_HEADER.format(name=name, version=version)
    for code in _CC_VARIANTS:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        names[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"Creative Commons {full_name} 4.0 License",
        ]
    templates = [
        LicenseTemplate(identifier, text) for identifier, text in texts.items()
    ]
    for identifier, aliases in names.items():
        lines = [
            statement.format(name)
            for name in aliases
            for statement in _STATEMENT_FORMATS
        ]
        lines.append(f"SPDX-License-Identifier: {identifier}")
        templates += [LicenseTemplate(identifier, line, STATEMENT) for line in lines]
    return [
        *templates,
        LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved", RESERVATION),
    ]
