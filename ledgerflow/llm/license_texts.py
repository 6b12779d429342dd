"""Known licence texts and notices, by SPDX identifier."""

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{WARRANTY}"""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
{ISC_WARRANTY}"""

ZERO_BSD = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted.
{ISC_WARRANTY}"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

KNOWN = {
    "MIT": [MIT, f"MIT License\n{MIT}", f"The MIT License (MIT)\n{MIT}",
            "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [ISC, f"ISC License\n{ISC}", "Licensed under the ISC License."],
    "0BSD": [ZERO_BSD, f"BSD Zero Clause License\n{ZERO_BSD}"],
    "BSD-2-Clause": [f"{BSD_CONDITIONS}\n{BSD_WARRANTY}", f"BSD 2-Clause License\n{BSD_CONDITIONS}\n{BSD_WARRANTY}"],
    "BSD-3-Clause": [f"{BSD_CONDITIONS}\n{BSD_THIRD}\n{BSD_WARRANTY}",
                     f"BSD 3-Clause License\n{BSD_CONDITIONS}\n{BSD_THIRD}\n{BSD_WARRANTY}"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     "SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL-2.1-only": ["SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0-only": ["SPDX-License-Identifier: LGPL-3.0-only"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "SPDX-License-Identifier: GPL-3.0-only"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}

# Digests (licenses.canonical_digest) of long licence texts in their published wordings, which differ in addresses
# and links, each with and without the appendix on how to apply the licence. A change of the canonical form changes them.
FULL_TEXTS = {
    "Apache-2.0": [
        "01bae72428daaa79c11a657b3ce6735f5b0057878a890789bcbb7db20083a61e",
        "2111987754ca7647fea023cb592d41a04ab9a4c46b0d50e4c729fb00cf846a51",
        "23c0498e738b86da84fa1ffb1ff43f4ef103f365367077ada18cd1db1813d6da",
        "69a51938c7bc3c6ce9082ac0a28a35902fc58dbb5eb1b5cc986220794fda9118",
        "704e2bc1fe11167bf80f6ff042eae8706a53f6c24b47c72166dbccc81169e0b4",
        "81e9b74a977a0320a7f1118705e033ed557f3f7d1e88cac937c574ad075941aa",
        "98378616989e23431b15181388a001fdeac0999db741918e302c5162392bcfbd",
        "b0552a470b35ebc6a8191e79a1840fa5a6ae46978f1b8a1dbb6eb94002fbbeb2",
        "d11911227366b1a07327a39408c5299a412dd61002931deb505f0c250c52f442",
        "e7c5260ee7e187aa32deaf9fe84733b5dbe1dd1f3c36f232c49799c716b73570",
        "ebc600199db9838b4fc2d5288a12598c2702142177a89b3443f5cc87b137d94b",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GFDL-1.2": [
        "2686528d2dbd9b442c26ed5f2501e03b750a331a765132de14a090e46b952a41",
    ],
    "GFDL-1.3": [
        "3cd72eff9c42afff748483ddb9c78c2144b5aa216d22e75d46e4a8866160215b",
    ],
    "GPL-1.0-only": [
        "74d0cd23803c9754c36f6ca0e1af411b418ed6b6564e757472bf0d870a1b5d1b",
        "9caf042595280548f0149ac88169a7f2e04f35b2a642cf00b991f00d48bfa4ce",
        "af30c0af27b90ec812acdb040f3dcc944a87cd893456690efe35063f39e3eeeb",
    ],
    "GPL-2.0-only": [
        "170a20f822f4b6582bc5aa7fb89056a62ff92891161df3b323edb8d6f3c753e9",
        "178d586a448701f01712744f9de166175b5625d05f71dd532a3d694e2b935def",
        "4005f8f040a757bea42817c94ba8b813517beb0cae30a5eb43ae82e76d91a81a",
        "4d32d0d9f4989ecba1d50e8553d6d4fbbbb3a6180883bf4e8f68898d64112441",
        "4f70e76ed2db640ff12b0d1cc33cf6372452bfff0ee30d67a4fbf198f85f49d7",
        "567431e0cecf84b6312bc959e490cb302e6fd2674efc2429a8fb429352424b6f",
        "9ae7be69efa3f455f0ee667233594633e945d0d8b238daf3e675f20da3c94630",
        "a6b95dadd043c5a969a5395471869a3ad489562cf361fd1e4e415c6a89d9fdcd",
        "a7c2951675b5c9ef35c78a93c83ce2eaa7fa1f6211cb781e0819640daf515e22",
        "ae49934a47b15ec36e1ce1eb7504b3439c29f0e9be2ed0f60ba20ad7124dcb7c",
        "b43c871f690e472f345bc0bd6a42f8caa0086d030da9e8c2825d088ee88c273a",
        "c230c00f329737cb7ce3d97a266318b4c9d4c1fd321335e592b2ce1112179b88",
    ],
    "GPL-3.0-only": [
        "1328f675e86a4ef30d04df0ccc382db5d00a020684e89b12e8c56931910dd015",
        "3ecde0be0315c3fc35631a3c63b5ab69f9dbc91d47aedc9c6b43d531c700412c",
        "ab649c0f1262bcbdc69500bd8133197e312a1a9f6f70370cbbcc10ffee38e92f",
        "d849abd7002f8540645fdad321b47d0ceff81d03928a70232dd968287e6ae0b6",
        "e52d5eaf4f5a8b1cdae6f2aaf08025ea48ce3bce662d00ce2ac7d3755e06a67c",
    ],
    "LGPL-2.0-only": [
        "8910d744b545fdb8d6d85b1fbcbbf5201ecde9897f83562272e5a6070b896a69",
        "b4114daa3dfa52e27e78b2c4e17acd58bf4381e812762f4ded0bcb8eabd1092c",
        "e0de5033b5ad2a24c0a1a8b04f09e33038ffa62d2bef7178de2a3c6f5d56f499",
        "ff773d8d898dfc51ae2dbf3baa20700673e8ceb153b13d26c525af34a59adf0c",
    ],
    "LGPL-2.1-only": [
        "294fb9ec58649c7eb0cf90fc2900ac1b28b82fb6da9d40d7599d6b7d399d4d2e",
        "41de6e82975ed3710b3867a9bb188521dea1b90f1d7366aa1462ec1a7b7873d0",
        "431499d04d584db07fb25c3c506d3d5aeed7c7499973a7906e8551d4e06aae44",
        "963f79d48038eed98d8341c84d8d3b765e99508a738d00654c0112f70a7c370c",
        "9bf9c99aeafbdbccd7456a00d574699e3deb41868375496cacbf170be719bebd",
        "e572bcec1cc1b49328df7d69405e212ec58b95743ad16b1e348e5360be96d57c",
    ],
    "LGPL-3.0-only": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "fbe9a0b96f52e03cb474f9a7083781399c011279e85b548118563ec96e659354",
    ],
    "MPL-2.0": [
        "9e79a7d513376f6fa1500e4df4f6276c6e7e61c5c3e28dcdb1acee24033acc56",
    ],
}
