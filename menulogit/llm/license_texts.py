"""Recognise documents that are, as a whole, the text of a known licence.

A text is reduced to a canonical form: lower case, without copyright lines, list numbers and a
title above the terms that only names a licence, with one spelling for words that have several, and with
single blanks for punctuation and white space. The SHA-256 digest of that form is looked up among the digests of the known licences.

The known digests are broadcast behind a check of their number. A null text has no digest and
matches nothing. Repeated rows each get a result. If several known licences share a text,
the least name is given. An empty table gives an empty result, and without known licences
nothing matches. Extra columns are not read.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_KNOWN = 100_000

# Spellings that licence texts use for one another, each with the form kept here.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment", "authoris": "authoriz", "organis": "organiz", "recognis": "recogniz",
    "favour": "favor", "behaviour": "behavior", "judgement": "judgment", "fulfil ": "fulfill ", "whilst": "while",
    "copyright holder": "copyright owner", "per cent": "percent", "merchantibility": "merchantability", "https": "http",
    "the regents and": "the copyright owners and", "the regents or": "the copyright owner or",
}

# What differs between copies of one licence, in lower case without punctuation, each with the form kept here.
VARIANTS = {
    r" neither the names? of .{1,120}? nor the names of (?:its|their|other|any) contributors ": " neither the name of the copyright owner nor the names of its contributors ",
    r" (?:51 franklin|59 temple|675 mass)(?: [\p{L}\p{N}]+){1,9}? usa ": " ",  # addresses of the Free Software Foundation
    r" http fsf org ": " ",
}

# Ends the terms where a licence goes on with advice on its use, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"

# Licence texts; longer ones lie in the folder licenses, in files named after the licence.
LICENSES = {
    **{f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name)},
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.""",
}


# A copyright line: the sign or a year follows the word, and no word on the line speaks of use or terms.
NOTICE = (r"(?m)^[^\p{L}\n©]*(?:copyright[ \t]*(?:©|\(c\)|[<\[]?(?:\d{4}|yyyy|19yy|year))|©|\(c\))"
          r"(?![^\n]*\b(?:licen[cs]\w*|permi\w+|grant\w*|revoke\w*|terms|use|uses|used|may|must|shall|only|not|without)\b)[^\n]*$")

# Names that stand as a title above the terms of the licences known here.
NAMES = (
    "mit", "expat", "mit/expat", "isc", "bsd", "new bsd", "modified bsd", "revised bsd", "simplified bsd", "freebsd", "bsd 2-clause", "bsd 3-clause",
    "2-clause bsd", "3-clause bsd", 'bsd 2-clause "simplified"', 'bsd 3-clause "new" or "revised"', "bsd zero clause", "zero-clause bsd",
    "zero clause bsd", "0bsd", "zlib", "zlib/libpng", "apache", "gnu general public", "gnu lesser general public", "gnu library general public",
    "gnu free documentation", "mozilla public", "artistic",
)
TITLE = (r"(?m)\A[^\p{L}\d]*(?:the )?(?:" + "|".join(re.escape(n) for n in NAMES) + r") licen[cs]e"
         r"(?: \((?:the )?[\p{L}\d-]{1,12}(?: licen[cs]e)?\))?[^\p{L}\d\n]*$")


def canonical(text: Column) -> Column:
    """The form in which two copies of one licence are equal."""
    out = F.lower(text)
    out = F.regexp_replace(out, NOTICE, " ")
    out = F.regexp_replace(out, r"(?m)^[^\p{L}\n]*(?:all rights reserved|end of terms and conditions)[^\p{L}\n]*$", " ")
    out = F.regexp_replace(out, TITLE, " ")
    out = F.regexp_replace(out, r"(?m)^[ \t]*\(?(?:\d{1,2}(?:\.\d{1,2})*|[a-z])[.)][ \t]+", " ")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, kept in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(kept))
    for variant, kept in VARIANTS.items():
        out = F.regexp_replace(out, variant, kept)
    return F.trim(out)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences that this module lists, also without what follows their terms."""
    rows = [(name, t) for name, text in LICENSES.items() for t in dict.fromkeys([text, text.partition(END)[0]])]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*[F.struct(F.lit(n).alias("license_id"), F.lit(t).alias("text")) for n, t in rows])))


def license_of(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, license_id) per row of docs; license_id is null where the text is no known licence."""
    digest = F.sha2(canonical(F.col("text")), 256)
    names = known.where("text is not null").groupBy(digest.alias("digest")).agg(F.min("license_id").alias("license_id"))
    if known.limit(MOST_KNOWN + 1).count() <= MOST_KNOWN:
        names = F.broadcast(names)
    return docs.select("doc_id", digest.alias("digest")).join(names, "digest", "left").select("doc_id", "digest", "license_id")
