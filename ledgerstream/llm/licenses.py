"""Licences named or quoted in documents, by known sentences and ordered rules over their sequence."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Normalised sentences of public licences and notices, and the identifier of each.
SENTENCES = {
    "licensed under the apache license version 2.0": "apache-notice",
    "licensed under the apache license version 2.0 the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-file",
    "you may obtain a copy of the license at": "apache-copy",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-keep",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-advertising",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "the name of the author may not be used to endorse or promote products derived from this software without specific "
    "prior written permission": "bsd-names",
    "this work is licensed under the gnu general public license version 3": "gpl3-notice",
    "licensed under the gnu general public license version 3": "gpl3-notice",
    "this program is free software": "gnu-free",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 3 of the license or at your option any later version": "gpl3-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 2 of the license or at your option any later version": "gpl2-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published "
    "by the free software foundation": "gpl2-only-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license version 3 as published "
    "by the free software foundation": "gpl3-only-terms",
    "you can redistribute it and or modify it under the terms of the gnu library general public license as published by "
    "the free software foundation either version 2 of the license or at your option any later version": "lgpl2-terms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
    "the free software foundation either version 2.1 of the license or at your option any later version": "lgpl2.1-terms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version": "lgpl3-terms",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-title",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version": "agpl3-terms",
    "this source code form is subject to the terms of the mozilla public license v. 2.0": "mpl2-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0 "
    "which is available at": "epl2-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v. 2.0 "
    "which is available at": "epl2-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v1.0 "
    "which accompanies this distribution and is available at": "epl1-notice",
    "eclipse public license v 2.0": "epl2-notice",
    "eclipse public license v 1.0": "epl1-notice",
    "licensed under cc by 4.0": "cc-by-notice",
    "licensed under cc by sa 4.0": "cc-by-sa-notice",
    "licensed under cc by nc 4.0": "cc-by-nc-notice",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "all rights reserved": "reserved",
}

#: Rules in the order in which they are tried: a licence and the sentences that must follow each other.
#: A matched sequence is used up, so that longer rules come before those that they contain.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-notice",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice", "apache-file", "apache-copy")),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-or-later", ("gpl3-terms",)),
    ("GPL-2.0-or-later", ("gpl2-terms",)),
    ("GPL-2.0-only", ("gpl2-only-terms",)),
    ("GPL-3.0-only", ("gpl3-only-terms",)),
    ("LGPL-2.0-or-later", ("lgpl2-terms",)),
    ("LGPL-2.1-or-later", ("lgpl2.1-terms",)),
    ("LGPL-3.0-or-later", ("lgpl3-terms",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0-or-later", ("agpl3-terms",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("Proprietary", ("reserved",)),
)

#: Reserved rights are a licence of their own only where no other is found, as most licence texts begin with them.
RESERVED = "Proprietary"

#: Names that stand alone after ``SPDX-License-Identifier:``.
IDENTIFIERS = tuple(dict.fromkeys(name for name, _ in RULES if name != RESERVED)) + (
    "0BSD", "Artistic-2.0", "BSL-1.0", "CC0-1.0", "CDDL-1.0", "EUPL-1.2", "GPL-2.0", "LGPL-2.1-only", "LGPL-3.0-only",
    "AGPL-3.0-only", "MPL-1.1", "Zlib")
SENTENCES |= {"spdx license identifier " + name.lower().replace("-", " "): f"spdx-{name}" for name in IDENTIFIERS}
RULES += tuple((name, (f"spdx-{name}",)) for name in IDENTIFIERS)

#: The holder's name in a sentence of the BSD licences, which each project fills in.
_HOLDER = "neither the name of the copyright holder nor"


def _pattern(sentence: str) -> str:
    words = r"[^A-Za-z0-9.]++".join(map(re.escape, sentence.split(" ")))
    return words.replace("the[^A-Za-z0-9.]++copyright[^A-Za-z0-9.]++holder", r"[^;:]{1,200}?") if sentence.startswith(_HOLDER) else words


#: A known sentence starts a line or follows the end of a sentence, perhaps after a number or letter in brackets.  It ends
#: at a mark or with a line, perhaps after an address.  Between its words there may be any marks and line breaks.  Few
#: marks may stand before it, so that long rows of marks are not read again from each of them.
_KNOWN = (r"(?im)(?:^|(?<=[.;:!?]\s))[^A-Za-z0-9\n]{0,80}+(?:[a-z0-9]{1,3}\)\s*+)?(" + "|".join(map(_pattern, sorted(SENTENCES, key=len, reverse=True)))
          + r")(?:\s+https?://\S*)?(?:[.;:!?](?=\s)|[^A-Za-z0-9\n]*$)")


def license_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences in a text, in order."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    plain = F.transform(F.regexp_extract_all(text, F.lit(_KNOWN), F.lit(1)), lambda s: F.regexp_replace(F.trim(
        F.regexp_replace(F.lower(s), r"[^a-z0-9.]+", " "), F.lit(" .")), "^neither the name of .*? nor", _HOLDER))
    return F.array_compact(F.transform(plain, lambda s: F.try_element_at(known, s)))


def licenses_of(sentences: Column) -> Column:
    """Licences whose rules match the sequence of sentence identifiers, each once, in the order of the rules."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {s} " for s in needed)).alias("needed"))
                      for name, needed in RULES])
    start = F.struct(F.array_join(F.transform(sentences, lambda s: F.concat(F.lit(" "), s, F.lit(" "))), "").alias("rest"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state.rest, rule.needed), F.struct(
            F.replace(state.rest, rule.needed, F.lit("|")).alias("rest"),
            F.array_append(state.names, rule["name"]).alias("names"))).otherwise(state)

    names = F.array_distinct(F.reduce(rules, start, apply, lambda state: state.names))
    return F.transform(F.array(names), lambda n: F.when(F.size(n) > 1, F.array_remove(n, RESERVED)).otherwise(n))[0]


def find_licenses(text: Column) -> Column:
    """Struct of the licence ``sentences`` in each whole text and the ``licenses`` they amount to.

    Case, punctuation and line breaks do not matter.  Null and empty texts have none.
    """
    sentences = license_sentences(F.coalesce(text, F.lit("")))
    return F.transform(F.array(sentences), lambda s: F.struct(
        s.alias("sentences"), F.when(F.size(s) > 0, licenses_of(s)).otherwise(F.array().cast("array<string>")).alias("licenses")))[0]
