"""Default license text and notice templates for license scanning."""

from __future__ import annotations

import re
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license. A match must also include every word in ``essential``.

    Essential words, such as a version number, distinguish the template from those of similar licenses.
    """

    license: str
    text: str
    essential: str = ""


# Grant clauses of common permissive licenses, and the standard Apache and GNU headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Warranty disclaimers that follow the grant clauses in the full license texts.
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Longer licenses bundled in license_texts, each with the start marker of its appendix, which copies often omit.
_BUNDLED_LICENSES = (
    ("Unlicense", "For more information"),
    ("Apache-2.0", "APPENDIX: How to apply"),
    ("MPL-2.0", "Exhibit A - Source Code Form"),
    ("GPL-2.0", "How to Apply These Terms"),
    ("GPL-3.0", "How to Apply These Terms"),
    ("LGPL-2.1", "How to Apply These Terms"),
    ("LGPL-3.0", None),
    ("CC0-1.0", None),
    ("CC-BY-3.0", "Creative Commons Notice"),
)

# (license identifier, name used in short notices, essential words)
_LICENSE_NAMES = (
    ("MIT", "MIT License", "MIT"),
    ("ISC", "ISC License", "ISC"),
    ("BSD-2-Clause", "BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla 2"),
)
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_NOTICE_VERBS = ("Licensed", "Released", "Distributed", "Available")


def standard_templates() -> list[Template]:
    """Return full texts, grant clauses, headers and notices of common licenses, plus "All rights reserved"."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD),
        Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
        Template("Unlicense", _UNLICENSE),
        Template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
        Template(
            "MPL-2.0",
            "subject to the terms of the Mozilla Public License, v. 2.0",
            "Mozilla 2",
        ),
        Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
        Template("All-Rights-Reserved", "All rights reserved"),
        Template("MIT", f"{_MIT} {_MIT_DISCLAIMER}"),
        Template("ISC", f"{_ISC} {_ISC_DISCLAIMER}"),
        Template("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}"),
        Template(
            "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}", "endorse"
        ),
        *_load_bundled_templates(),
    ]
    notices = [
        (identifier, f"the {name}", essential)
        for identifier, name, essential in _LICENSE_NAMES
    ]
    for identifier, name, version in _GNU:
        templates.append(
            Template(
                identifier,
                _GNU_HEADER.format(name=name, version=version),
                f"{name} {version}",
            )
        )
        notices.append(
            (identifier, f"the {name}, version {version}", f"{name} {version}")
        )
    for code, name in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            notices.append(
                (f"CC-{code}-{version}", f"CC {code} {version}", f"CC {code} {version}")
            )
            notices.append(
                (
                    f"CC-{code}-{version}",
                    f"a Creative Commons {name} {version}",
                    f"{name} {version}",
                )
            )
    for identifier, name, essential in notices:
        templates += [
            Template(identifier, f"{verb} under {name}", essential)
            for verb in _NOTICE_VERBS
        ]
    identifiers = dict.fromkeys(template.license for template in templates)
    return templates + [
        Template(name, f"SPDX-License-Identifier: {name}", name) for name in identifiers
    ]


def _load_bundled_templates() -> list[Template]:
    """Load each bundled license with and without its appendix, trimming surrounding non-word characters."""
    templates = []
    for identifier, appendix_marker in _BUNDLED_LICENSES:
        text = (
            resources.files(__package__) / "license_texts" / f"{identifier}.txt"
        ).read_text(encoding="utf-8")
        variants = (
            [text, text[: text.index(appendix_marker)]] if appendix_marker else [text]
        )
        templates += [
            Template(identifier, re.search(r"(?s)\w.*\w", variant)[0])
            for variant in variants
        ]
    return templates
