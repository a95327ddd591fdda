"""Find licence texts and notices by their word bigrams.

Texts are normalised to lower-case words, whatever lines and paragraphs they stand in. Windows of each
template's size, give or take what the threshold allows, are compared to it by the Dice coefficient of
their distinct word bigrams, 2 * common / (own + template's). A window starts and ends at a bigram of
the template, and only where enough of them stand close together, so most texts need no comparison.
Its end is chosen by counting places, so where a passage repeats a word pair of the template, its score can
lie a little below that of the best possible window.

Everything runs as SQL functions on single rows; nothing is shuffled.

Defined results: null and empty texts match nothing; passages of one word have no bigram and match
nothing; of licences whose windows overlap the closest counts, on ties the first by name; "all rights
reserved" shortly before a licence is part of its copyright line and not reported; a licence found in
several places of a document is reported once, with its best score.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import let

LEAST_DICE = 0.85

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {license} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work}
is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {license} for more details.
"""
GPL, LGPL, AGPL = "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"
GPL_HEADER = GNU_HEADER.format(work="program", license=GPL, version="3")
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for
the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
"""
CC0_NOTICE = """
To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.
"""

# (licence, text): full grants, file headers and one-line notices.
TEMPLATES = (
    ("AGPL-3.0", GNU_HEADER.format(work="program", license=AGPL, version="3")),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", CC0_NOTICE),
    ("GPL-2.0", GNU_HEADER.format(work="program", license=GPL, version="2")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", GPL_HEADER),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", ISC_GRANT),
    ("LGPL-2.1", GNU_HEADER.format(work="library", license=LGPL, version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(work="library", license=LGPL, version="3")),
    ("MIT", MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", MPL_HEADER),
    ("Unlicense", UNLICENSE),
    ("proprietary", "All rights reserved."),
)

# Word pairs that tell a licence from its relatives: a passage without its licence's pair is not that licence.
TELLING = {
    "AGPL-3.0": "affero general",
    "BSD-3-Clause": "endorse or",
    "GPL-2.0": "version 2",
    "GPL-3.0": "version 3",
    "LGPL-2.1": "2 1",
    "LGPL-3.0": "version 3",
}
# A reservation of rights that a licence follows within this many words belongs to its copyright line.
RESERVATION, COPYRIGHT_LINE_WORDS = "proprietary", 20


def template_bigrams(text: str) -> list[str]:
    """The word bigrams of a template, in order."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def bigrams(text: Column) -> Column:
    """The word bigrams of a text, in order."""
    bare = F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))

    def pairs(words: Column) -> Column:
        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))
        )

    return let(F.split(bare, " "), pairs)


def windows_like(grams: Column, places: Column, name: str, template: list[str], least_dice: float) -> Column:
    """Windows of ``grams`` that match a template, as (start, end, license, dice).

    ``places`` are those of any template's bigrams. From each start the end is taken where the share of
    the template's bigrams is highest.
    """
    distinct = sorted(set(template))
    # Dice >= d needs d / (2 - d) of the template's bigrams in a window of at most (2 - d) / d times its size.
    needed = max(1, math.ceil(len(distinct) * least_dice / (2 - least_dice) - 1e-9))
    reach = math.floor(len(template) * (2 - least_dice) / least_dice + 1e-9)

    def matching(at: Column) -> Column:
        def closest_end(start: Column, i: Column) -> Column:
            ahead = F.filter(F.slice(at, i + 1, reach), lambda end: end - start < reach)
            share = F.transform(ahead, lambda end, n: F.struct(((n + 1) / (end - start + 1 + len(template))).alias("share"), end.alias("end")))
            return F.when(F.get(at, i + needed - 1) - start < reach, F.struct(start.alias("start"), F.array_max(share)["end"].alias("end")))

        def scored(window: Column) -> Column:
            own = F.array_distinct(F.slice(grams, window["start"] + 1, window["end"] - window["start"] + 1))
            dice = let(own, lambda o: 2.0 * F.size(F.array_intersect(o, F.array(*map(F.lit, distinct)))) / (F.size(o) + len(distinct)))
            told = F.array_contains(own, TELLING[name]) if name in TELLING else F.lit(True)
            score = F.when(told, dice).otherwise(0.0)
            return F.struct(window["start"].alias("start"), window["end"].alias("end"), F.lit(name).alias("license"), score.alias("dice"))

        windows = F.filter(F.transform(at, closest_end), lambda w: w.isNotNull())
        return F.filter(F.transform(windows, scored), lambda m: m["dice"] >= least_dice)

    return let(F.filter(places, lambda i: F.get(grams, i).isin(distinct)), matching)


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least_dice: float = LEAST_DICE,
    found: str = "licenses",
) -> DataFrame:
    """``docs`` with an array of (license, dice), one entry per licence found, in ``found``."""
    known = [(name, grams) for name, body in templates if (grams := template_bigrams(body))]
    every = sorted({gram for _, grams in known for gram in grams})
    # A template has at most one window from each start, so windows that meet are at most this far apart in order of start.
    longest = max((len(grams) for _, grams in known), default=0) * (2 - least_dice) / least_dice
    apart = len(known) * (math.ceil(longest) + COPYRIGHT_LINE_WORDS + 1)

    def matches(grams: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(grams)), lambda i: F.get(grams, i).isin(every))
        return let(places, lambda at: F.flatten(F.array(*(windows_like(grams, at, *k, least_dice) for k in known))))

    def closest(windows: Column) -> Column:
        def beaten(m: Column, o: Column) -> Column:
            closer = (o["dice"] > m["dice"]) | ((o["dice"] == m["dice"]) & (o["license"] < m["license"]))
            overlapping = (o["start"] <= m["end"]) & (m["start"] <= o["end"]) & closer & (m["license"] != RESERVATION)
            introduced = (m["license"] == RESERVATION) & o["start"].between(m["start"], m["end"] + COPYRIGHT_LINE_WORDS)
            return (o["license"] != m["license"]) & (overlapping | introduced)

        def stands(m: Column, i: Column) -> Column:
            near = F.slice(windows, F.greatest(i + 1 - apart, F.lit(1)), F.lit(2 * apart + 1))
            return ~F.exists(near, lambda o: beaten(m, o))

        left = F.filter(windows, stands)
        return F.array_distinct(F.transform(left, lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license"))))

    def once_each(ordered: Column) -> Column:
        names = F.array_distinct(F.transform(ordered, lambda m: m["license"]))
        return F.transform(names, lambda n: F.get(F.filter(ordered, lambda m: m["license"] == n), F.lit(0)))

    best_first = F.reverse(F.array_sort(let(F.array_sort(let(bigrams(F.coalesce(docs[text], F.lit(""))), matches)), closest)))
    return docs.withColumn(found, let(best_first, once_each))
