"""Standard notice templates for common licences, as worded by their publishers."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice or full text, labelled with its SPDX identifier where one exists."""

    license: str
    text: str


def load_templates(directory: str) -> list[LicenseTemplate]:
    """Load one template per file from a directory of full licence texts, such as the SPDX list."""
    files = sorted(path for path in Path(directory).iterdir() if path.is_file())
    return [
        LicenseTemplate(
            path.name.removesuffix(".txt"), path.read_text("utf-8", errors="replace")
        )
        for path in files
        if not path.is_symlink()
    ]


# Standard source file header recommended by the GNU licences.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the {title} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
_GNU_WARRANTY = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
    WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the {title} for more details."""
_GNU_LICENCES = {
    "GPL-1.0": ("program", "GNU General Public License", "1"),
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
    "LGPL-2.0": ("library", "GNU Library General Public License", "2"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
}
_GNU_TEMPLATES = [
    LicenseTemplate(spdx_id, template.format(work=work, title=title, version=version))
    for spdx_id, (work, title, version) in _GNU_LICENCES.items()
    for template in (
        "licensed under the {title}, version {version}",
        _GNU_HEADER,
        f"{_GNU_HEADER} {_GNU_WARRANTY}",
    )
]

# Creative Commons licence elements and their six valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TEMPLATES = [
    LicenseTemplate(f"CC-{variant}-4.0", text)
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for text in (
        f"Licensed under CC {variant} 4.0",
        f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} 4.0 International",
    )
]

# BSD licence clauses. They follow a copyright line ending in "All rights reserved."
_BSD_TWO_CLAUSES = """All rights reserved. Redistribution and use in source and binary forms, with
    or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_OTHER_TEMPLATES = [
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("CC0-1.0", "Creative Commons Legal Code. CC0 1.0 Universal"),
    *(
        LicenseTemplate(
            f"GFDL-{version}",
            f"""Permission is granted to copy, distribute and/or modify this document under the
            terms of the GNU Free Documentation License, Version {version} or any later version
            published by the Free Software Foundation""",
        )
        for version in ("1.2", "1.3")
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "LGPL-3.0",
        """This version of the GNU Lesser General Public License incorporates the terms and
        conditions of version 3 of the GNU General Public License, supplemented by the additional
        permissions listed below.""",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License
        is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied.
        See the License for the specific language governing rights and limitations under the
        License. The Original Code is ___. The Initial Developer of the Original Code is ___.
        Portions created by ___ are Copyright (C) ___. All Rights Reserved. Contributor(s): ___.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
]

_TEXT_TEMPLATES = (*_GNU_TEMPLATES, *_CC_TEMPLATES, *_OTHER_TEMPLATES)

# Source files often have only an SPDX tag. The "-only" and "-or-later" suffixes are ignored.
_SPDX_TAG_TEMPLATES = [
    LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in sorted({template.license for template in _TEXT_TEMPLATES})
]

NOTICES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    *_TEXT_TEMPLATES,
    *_SPDX_TAG_TEMPLATES,
)
