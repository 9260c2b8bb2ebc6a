"""Texts and names of common licenses."""

from __future__ import annotations


def _gnu(kind: str, version: str, work: str = "program") -> str:
    return f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the
        GNU {kind} Public License as published by the Free Software Foundation; either version {version} of
        the License, or (at your option) any later version. This {work} is distributed in the hope that it
        will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details."""


def _gnu_opening(kind: str, version: str, date: str, preamble: str) -> str:
    return f"""GNU {kind} PUBLIC LICENSE Version {version}, {date} Copyright (C) {date[-4:]} Free Software
        Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document,
        but changing it is not allowed. {preamble}"""


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_ENDORSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_ADVERTISE = """All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""

#: Notices and texts of common licenses, in their authors' words.
LICENSES: dict[str, str] = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "GPL-2.0": _gnu("General", "2"),
    "LGPL-2.0": _gnu("Library General", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} 3. {_ENDORSE}",
    "BSD-4-Clause": f"{_BSD} 3. {_ADVERTISE} 4. {_ENDORSE}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain a copy of
        the License at http://www.mozilla.org/MPL/""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
        as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    # Licenses whose notices differ from their texts, by how the texts begin.
    "Apache-2.0 text": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND
        CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and
        conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
    "GPL-2.0 text": _gnu_opening("GENERAL", "2", "June 1991", "Preamble The licenses for most software are designed to take away your freedom to share and change it."),
    "GPL-3.0 text": _gnu_opening("GENERAL", "3", "29 June 2007", "Preamble The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    "AGPL-3.0 text": _gnu_opening("AFFERO GENERAL", "3", "19 November 2007", "Preamble The GNU Affero General Public License is a free, copyleft license for software and other kinds of works."),
    "LGPL-3.0 text": _gnu_opening("LESSER GENERAL", "3", "29 June 2007", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License."),
    "MPL-2.0 text": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or
        legal entity that creates, contributes to the creation of, or owns Covered Software.""",
    "EPL-2.0 text": """Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS
        ECLIPSE PUBLIC LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES
        RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.""",
}

#: Words in a row that tell a license from those that otherwise read much alike.
TELLING: dict[str, tuple[str, ...]] = {
    "MIT notice": ("MIT",),
    "Apache-2.0 notice": ("Apache License, Version 2.0",),
    "GPL-3.0 notice": ("GNU General Public License, version 3",),
    "CC-BY-NC-4.0 notice": ("CC BY-NC 4.0",),
    "CC-BY-4.0 notice": ("CC BY 4.0",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "GPL-3.0": ("GNU General Public", "version 3"),
    "GPL-2.0": ("GNU General Public", "version 2"),
    "LGPL-2.0": ("GNU Library General Public", "version 2"),
    "LGPL-2.1": ("GNU Lesser General Public", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public", "version 3"),
    "AGPL-3.0": ("GNU Affero General Public", "version 3"),
    "BSD-3-Clause": ("endorse or promote products",),
    "BSD-4-Clause": ("advertising materials mentioning", "endorse or promote products"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "Apache-2.0 text": ("Apache License Version 2.0",),
    "GPL-2.0 text": ("GNU General Public License Version 2",),
    "GPL-3.0 text": ("GNU General Public License Version 3",),
    "AGPL-3.0 text": ("GNU Affero General Public License Version 3",),
    "LGPL-3.0 text": ("GNU Lesser General Public License Version 3",),
    "MPL-2.0 text": ("Mozilla Public License Version 2.0",),
    "EPL-2.0 text": ("Eclipse Public License - v 2.0",),
}

#: Words before "under" that say that a work is put under something.
GRANTS = "available covered distributed issued licenced licensed offered provided published redistributed released relicensed shared".split()
#: What licenses are called after their names.
LICENSE_WORDS = "license licence licenses licences".split()
#: Words that stand between "under" and a name, beside those of other names.
LINKS = "a an and any both conditions either following in its of or same terms the their this version versions".split()


def _gnu_names(kind: str, short: str, version: str) -> tuple[str, ...]:
    full = version if "." in version else f"{version}.0"
    long = f"GNU {kind} Public License"
    names = [f"version {version} of the {long}", f"version {version} of the {short}", f"{short}v{version}", f"{short}-{full}"]
    names += [f"{short}-{full}-only", f"{short}-{full}-or-later", f"{short}-{full}+", f"{short}v{version}+"]
    for name in (long, f"{long} ({short})", short):
        names += [f"{name} {v}" for n in {version, full} for v in (n, f"v{n}", f"version {n}")]
    return tuple(names)


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{code}-{v}": (
            f"CC {code} {v}",
            f"CC-{code} {v}",
            f"CC-{code}-{v}",
            f"Creative Commons {code} {v}",
            f"Creative Commons {long} {v}",
            f"Creative Commons {long.replace('-', ' ')} {v}",
        )
        for code, long in kinds.items()
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
    }


#: What notices call the licenses that they put a work under.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0"),
    "GPL-1.0": _gnu_names("General", "GPL", "1"),
    "GPL-2.0": _gnu_names("General", "GPL", "2"),
    "GPL-3.0": _gnu_names("General", "GPL", "3"),
    "LGPL-2.0": _gnu_names("Library General", "LGPL", "2"),
    "LGPL-2.1": _gnu_names("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_names("Lesser General", "LGPL", "3"),
    "AGPL-3.0": _gnu_names("Affero General", "AGPL", "3"),
    "BSD": ("BSD License", "BSD"),
    "BSD-2-Clause": (
        "BSD 2-Clause",
        "2-Clause BSD",
        "2-Clause BSD License",
        "Simplified BSD",
        "Simplified BSD License",
        "BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "3-Clause BSD License",
        "New BSD",
        "New BSD License",
        "Modified BSD",
        "Modified BSD License",
        "Revised BSD",
        "Revised BSD License",
        "BSD-3-Clause",
    ),
    "BSD-4-Clause": (
        "BSD 4-Clause",
        "4-Clause BSD",
        "4-Clause BSD License",
        "Original BSD",
        "Original BSD License",
        "BSD-4-Clause",
    ),
    "0BSD": ("0BSD", "Zero-Clause BSD"),
    "ISC": ("ISC License", "ISC"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1", "MPL-1.1"),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License, v. 2.0",
        "MPL 2.0",
        "MPL-2.0",
    ),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "EPL 1.0", "EPL-1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "EPL 2.0", "EPL-2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero", "Creative Commons CC0", "Creative Commons CC0 1.0"),
    "Unlicense": ("Unlicense",),
    **_creative_commons(),
}
