"""Licence notices in small made-up documents."""

from __future__ import annotations

from tests.llm.corpus import documents, odd_texts
from wattaudit.llm.licence_scan import scan_licences

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice."""
CASES = {
    "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "GNU General Public License as published by the Free Software Foundation, either version 3.\nOr, at your option, any later version.": ["GPL-3.0-or-later"],
    "Released under the MIT License. All rights reserved.": ["All-rights-reserved", "MIT"],
    "LICENSED UNDER CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    BSD: ["BSD-2-Clause"],
    BSD + "\nNeither the name of the holder nor its contributors may be used to endorse or promote products.": ["BSD-3-Clause"],
    "He lost his driving license in the park.": [],
}

#: The headers that the licences themselves ask for, wrapped as published.
GPL_END = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
GPL_START = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.
"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.

You should have received a copy of the GNU Lesser General Public
License along with this library; if not, write to the Free Software
Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
HEADERS = {
    GPL_START.format(";", ";", 2) + GPL_END: ["GPL-2.0-or-later"],
    GPL_START.format(":", ",", 3) + GPL_END: ["GPL-3.0-or-later"],
    "".join(f" * {line}\n" for line in (GPL_START.format(":", ",", 3) + GPL_END).split("\n")): ["GPL-3.0-or-later"],
    LGPL: ["LGPL-2.1-or-later"],
    "See the GNU\nGeneral Public License for more details.": ["GPL"],
    MPL: ["MPL-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause\n// Copyright of the authors": ["BSD-3-Clause"],
    "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\nint x;": ["GPL-2.0", "MIT"],
    "# SPDX-License-Identifier: LGPL-2.1+\n# All rights\n# reserved": ["All-rights-reserved", "LGPL-2.1-or-later"],
    "spdx-license-identifier: apache-2.0": ["Apache-2.0"],
    "See the GNU General Public License for more details. " * 9000: ["GPL"],
    "Shared under CC BY-ND 4.0.": ["CC-BY-ND"],
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA"],
}

GPL_TEXT = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.

  The GNU General Public License is a free, copyleft license for software and other kinds of works.

  13. Use with the GNU Affero General Public License.

  You have permission to combine any covered work with one under version 3 of the GNU Affero General Public License.

"""
OTHERS = {
    GPL_TEXT: ["GPL-3.0"],
    GPL_TEXT + GPL_START.format(":", ",", 3) + GPL_END + "\nUse the GNU Lesser General Public License instead of this License.": ["GPL-3.0"],
    GPL_TEXT + "Parts are under the MIT License.": ["GPL-3.0", "MIT"],
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": ["ISC"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": ["0BSD"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": ["Zlib"],
    "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
    "Licensed under the Apache License 2.0": ["Apache-2.0"],
    "License: MIT": ["MIT"],
    "License: GPLv3+": ["GPL-3.0-or-later"],
    "Under GPL-2.0-or-later or LGPL v2.1.": ["GPL-2.0-or-later", "LGPL-2.1"],
    "Not licensed under the GNU General Public License version 3": [],
    "It is not licensed under the GPL v2 but under the MIT license.": ["MIT"],
}


def test_licence_texts_names_and_denials(spark):
    got = {r.doc_id: r.licences for r in scan_licences(documents(spark, list(OTHERS) * 2)).collect()}
    assert [got[i] for i in range(2 * len(OTHERS))] == list(OTHERS.values()) * 2


def test_standard_headers(spark):
    got = {r.doc_id: r.licences for r in scan_licences(documents(spark, list(HEADERS))).collect()}
    assert [got[i] for i in range(len(HEADERS))] == list(HEADERS.values())


def test_notices(spark):
    texts = [*CASES, *odd_texts()]
    got = {r.doc_id: r.licences for r in scan_licences(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [*CASES.values(), *[[]] * len(odd_texts())]
    assert scan_licences(documents(spark, []).where("false")).count() == 0
