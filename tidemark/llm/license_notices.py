"""Wordings of common licence notices by SPDX identifier.

``{}`` stands for up to 15 words that each notice fills in, such as a name, an address or a list mark; at the end, for
the rest of the sentence. The folder
``license_texts`` holds the licences that are too long to stand here.
"""

from __future__ import annotations

from importlib.resources import files

_GNU = ("{{}} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {} Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. {} Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. ")
_BSD_NAMES = ("{} Neither the name of {} nor the names of {} contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY {} \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
            "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
            "{} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT "
            "NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
            "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
            "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
            "POSSIBILITY OF SUCH DAMAGE.")

NOTICES = {
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3.",
                      "GNU Affero General Public License Version 3, 19 November 2007"],
    "AGPL-3.0-or-later": [_GNU.format("Affero General Public", "3")],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at {} Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD + _BSD_END],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", _BSD + _BSD_NAMES + _BSD_END],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "Released under CC0 1.0 Universal.",
                "To the extent possible under law, {} has waived all copyright and related or neighboring rights to {}"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     "GNU General Public License Version 2, June 1991"],
    "GPL-2.0-or-later": [_GNU.format("General Public", "2")],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "GNU General Public License Version 3, 29 June 2007"],
    "GPL-3.0-or-later": [_GNU.format("General Public", "3")],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
        "PROVIDED \"AS IS\" AND {} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."],
    "LGPL-2.1-only": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                      "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-2.1-or-later": [_GNU.format("Lesser General Public", "2.1")],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                      "GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-3.0-or-later": [_GNU.format("Lesser General Public", "3")],
    "MIT": [
        "Released under the MIT License.", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice {} shall be included in all copies or substantial portions of the Software. THE "
        "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {} BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
        "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at {}"],
}


def common_notices() -> dict[str, list[str]]:
    """All wordings of every licence: short notices, file headers, SPDX tags and full texts."""
    texts = {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in (files(__package__) / "license_texts").iterdir()}
    return {name: [*short, f"SPDX-License-Identifier: {name}", *texts.get(name, [])] for name, short in NOTICES.items()}
