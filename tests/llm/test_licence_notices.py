"""Licence notices as projects write them, and texts that only mention licences."""

import pytest

from patent_spark.llm.licences import RULES, SENTENCES, SentenceBook, match_rules, without_copyright_lines

NOTICES = {
    "SPDX-License-Identifier: MIT": "MIT",
    "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-or-later\nexit": "GPL-2.0",
    "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause",
    "<!-- SPDX-License-Identifier: CC-BY-SA-4.0 -->": "CC-BY-SA-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
    "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
    "This library is distributed under the 2-clause BSD license.": "BSD-2-Clause",
    "Released under the New BSD License": "BSD-3-Clause",
    "This project is licensed under the GNU General Public License v3.0 - see the file COPYING.": "GPL-3.0",
    "This tool is released under the terms of the GNU General Public License, version 2.": "GPL-2.0",
    "The code is licensed under GPLv3.": "GPL-3.0",
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "GPL-3.0",
    "Licensed under the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
    "This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n * which is available at": "EPL-2.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This package is distributed under the terms of the MIT license.": "MIT",
    "Licensed under the Mozilla Public License 2.0.": "MPL-2.0",
}
# Made-up sentences that state no licence.
OTHERS = [
    "We compared the MIT license with the GNU General Public License v3.0 last year.",
    "The work is not licensed under the BSD 3-Clause License.",
    "The Creative Commons Attribution 4.0 text is long. Eclipse and boost are words too.",
    "A driving license was released under the bridge in version 3.",
    "",
]
BOOK = SentenceBook(SENTENCES)


def licences(text):
    return match_rules(without_copyright_lines(BOOK(text)), RULES)


@pytest.mark.parametrize("text", NOTICES)
def test_notice_names_its_licence(text):
    for whole in (text, f"Some words before.\n\n{text}\n\nSome words after."):
        assert licences(whole) == [NOTICES[text]]


@pytest.mark.parametrize("text", OTHERS)
def test_a_mention_is_no_notice(text):
    assert licences(text) == []


def test_every_rule_uses_known_sentences():
    assert {name for _, wanted in RULES for name in wanted} <= set(SENTENCES)
