"""Licence texts and notices to compare with.

The wording is that of the licences' own publishers; names and years are left
out.  Several texts may stand for one licence.  Versions and kinds of a licence
that differ in a few words all have texts here, so that each finds its own; where
a text names no version, the first one listed counts.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

ZERO_BSD = ISC.replace("provided that the above copyright notice and this permission notice appear in all copies", "")

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. 4. Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

# All GNU notices speak of a program: were it a library in some, that word would
# weigh as much as the licence's name.
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
details."""

GNU_ONLY_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
{name} version {version} as published by the Free Software Foundation. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {name} for more details."""

GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {version} or any later version published by the Free Software Foundation; with no
Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."""

MPL_1_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY
OF ANY KIND, either express or implied. See the License for the specific language governing rights and limitations under
the License."""

MPL_2_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

EPL_1_NOTICE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""

EPL_2_NOTICE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

CC0_NOTICE = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide. This software is distributed without any warranty. You should
have received a copy of the CC0 Public Domain Dedication along with this software. If not, see
http://creativecommons.org/publicdomain/zero/1.0/."""

BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software
is furnished to do so, all subject to the following:"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

GNU_LICENCES = (
    ("GPL", "General Public License", ("3", "2", "1")),
    ("LGPL", "Lesser General Public License", ("3", "2.1")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
)

CC_LICENCES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))


def _gnu_templates() -> list[tuple[str, str]]:
    line = "This work is licensed under the GNU {name}, version {version}."
    return [
        (f"{short}-{version if '.' in version else version + '.0'}", text.format(name=name, version=version))
        for short, name, versions in GNU_LICENCES
        for version in versions
        for text in (GNU_NOTICE, GNU_ONLY_NOTICE, line)
    ]


def _cc_templates() -> list[tuple[str, str]]:
    return [
        (f"CC-{short}-{version}", text)
        for version, scope in CC_VERSIONS
        for short, name in CC_LICENCES
        for text in (
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
        )
    ]


TEMPLATES = (
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("0BSD", ZERO_BSD),
    ("BSD-2-Clause", BSD_TERMS),
    ("BSD-3-Clause", f"{BSD_TERMS} {BSD_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{BSD_TERMS} {BSD_ADVERTISING}"),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    *_gnu_templates(),
    *((f"GFDL-{version}", GFDL_NOTICE.format(version=version)) for version in ("1.3", "1.2", "1.1")),
    ("MPL-2.0", MPL_2_NOTICE),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", MPL_1_NOTICE),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("EPL-2.0", EPL_2_NOTICE),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("EPL-1.0", EPL_1_NOTICE),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("Unlicense", UNLICENSE),
    ("CC0-1.0", CC0_NOTICE),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("BSL-1.0", BOOST),
    ("Zlib", ZLIB),
    *_cc_templates(),
)
