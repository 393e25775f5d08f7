"""Templates for common licences and licence notices, in the markup that `licenses.TemplateAutomaton` parses."""

# Name-only mentions of a licence family.
MENTIONS = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_COPYRIGHT = (
    '<<beginOptional>>Copyright <<var;name="holder";match=".{1,20}">><<endOptional>>'
)
_VERSION = '<<beginOptional>><<var;name="version";match="version|v">><<endOptional>>'

_MIT_TEXT = f"""{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<var;name="spelling";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT SHALL
<<var;name="liable";match=".{{1,}}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<var;name="bullet";match=".{{0,1}}">> Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
<<var;name="bullet";match=".{{0,1}}">> Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """
<<var;name="bullet";match=".{0,1}">> Neither the name of <<var;name="holder";match=".{1,}">> nor the names of
<<beginOptional>>its<<endOptional>> contributors may be used to endorse or promote products derived from this software
without specific prior written permission."""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var;name="provider";match=".{1,}">> "AS IS" AND ANY
<<var;name="spelling";match="EXPRESS|EXPRESSED">> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<var;name="liable";match=".{1,}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC_TEXT = f"""{_COPYRIGHT}
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="provider";match=".{{1,}}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
<<var;name="liable";match=".{{1,}}">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = f"""<<beginOptional>>Licensed under the<<endOptional>> Apache License, {_VERSION} 2.0
<<beginOptional>>(the "License"); you may not use this <<var;name="work";match=".{{1,3}}">> except in compliance with
the License.<<endOptional>>"""

_PUBLISHER = """<<beginOptional>>as published by the Free Software Foundation,
<<beginOptional>>either<<endOptional>><<endOptional>>"""

# The GNU licences, with their names and versions.
_GNU_LICENSES = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}

# The Creative Commons licences, with their full names.
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = {
    **MENTIONS,
    "mit-text": _MIT_TEXT,
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "isc": _ISC_TEXT,
    "apache-2.0": _APACHE_NOTICE,
    "mpl-2.0": f"Mozilla Public License, {_VERSION} 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-1.0": "CC0 1.0 <<beginOptional>>Universal<<endOptional>>",
    "all-rights-reserved": f"{_COPYRIGHT} All rights reserved.",
    **{
        label: f"GNU {name} Public License {_PUBLISHER} version {version}"
        for label, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"cc-{code}-{version}": f'<<var;name="title";match="CC {code}|Creative Commons {name}">> {version}'
        for code, name in _CC_LICENSES.items()
        for version in ("3.0", "4.0")
    },
}
