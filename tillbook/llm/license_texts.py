"""Text templates for common licenses and license notices, by SPDX identifier.

Words in square brackets distinguish a license from similar ones, so a match must include them.
"""

import re
from pathlib import Path

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE = """
Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse] or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version [{version}] of the License, or
(at your option) any [later] version.
"""

# The identifier, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "[GNU] General Public License", "2"),
    ("GPL-3.0", "[GNU] General Public License", "3"),
    ("LGPL-2.1", "[GNU Lesser] General Public License", "2.1"),
    ("LGPL-3.0", "[GNU Lesser] General Public License", "3"),
    ("AGPL-3.0", "[GNU Affero] General Public License", "3"),
)

# The abbreviation and full name of each set of Creative Commons terms.
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def get_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in (license id, template text) pairs. A license may have several."""
    templates = [
        ("MIT", _MIT),
        ("MIT", "Released under the [MIT] License"),
        ("MIT", "Licensed under the [MIT] License"),
        ("Apache-2.0", _APACHE),
        ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]"),
        ("BSD-2-Clause", _BSD_TWO_CLAUSES),
        ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
        ("ISC", _ISC),
        ("MPL-2.0", _MOZILLA),
        (
            "Unlicense",
            "This is free and [unencumbered] software released into the public domain",
        ),
        ("CC0-1.0", "[CC0] 1.0 Universal"),
    ]
    for license_id, name, version in _GNU_LICENSES:
        notice = f"This work is licensed under the {name}, version [{version}]"
        templates.append((f"{license_id}-only", notice))
        templates.append(
            (f"{license_id}-or-later", _GNU_HEADER.format(name=name, version=version))
        )
    for abbreviation, full_name in _CREATIVE_COMMONS_TERMS:
        for version in ("3.0", "4.0"):
            license_id = f"CC-{abbreviation}-{version}"
            templates.append(
                (license_id, f"Licensed under [CC {abbreviation} {version}]")
            )
            templates.append(
                (
                    license_id,
                    f"Licensed under a Creative Commons [{full_name} {version}]",
                )
            )
    license_ids = dict.fromkeys(license_id for license_id, _ in templates)
    tags = [
        (license_id, f"SPDX-License-Identifier: [{license_id}]")
        for license_id in license_ids
    ]
    return [
        *templates,
        *tags,
        ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    ]


def load_templates(folder: str, pattern: str = "*.txt") -> list[tuple[str, str]]:
    """Load one template per text file in a local folder, such as the SPDX license list.

    The file name without `.txt` is the license id. Square brackets in the files are treated as
    punctuation and do not mark required words.
    """
    files = sorted(Path(folder).glob(pattern))
    if not files:
        raise FileNotFoundError(f"{folder} has no file named like {pattern}")
    return [
        (
            file.name.removesuffix(".txt"),
            re.sub(r"[][]", " ", file.read_text("utf-8", "replace")),
        )
        for file in files
    ]
