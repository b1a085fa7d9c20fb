"""Find software and content licences in texts with ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, let

#: Phrases that name a licence outright, with the label that each gives.
BASE_PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: label | words that every match holds | pattern of the licence's name. Texts are words split by
#: single blanks, so "Version 2.0" reads "version 2 0". More specific names come first.
LICENCES = """
agpl-3 | affero | gnu affero general public licen[sc]e(?: (?:version|v) ?3(?: 0)?)?
agpl-3 | agpl | agpl(?: (?:version )?v?3(?: 0)?)?
lgpl-2.1 | lesser general public | gnu lesser general public licen[sc]e (?:version |v)?2 1
lgpl-3 | lesser general public | gnu lesser general public licen[sc]e (?:version |v)?3(?: 0)?
lgpl | lesser general public | (?:gnu )?lesser general public licen[sc]e
lgpl-2 | library general public | (?:gnu )?library general public licen[sc]e(?: (?:version |v)?2(?: 0)?)?
lgpl-2.1 | lgpl | lgpl (?:version )?v?2 1
lgpl-3 | lgpl | lgpl (?:version )?v?3(?: 0)?
gpl-2 | general public | gnu general public licen[sc]e (?:version |v)?2(?: 0)?
gpl-3 | general public | gnu general public licen[sc]e (?:version |v)?3(?: 0)?
gpl | general public | gnu general public licen[sc]e
gpl-2 | gpl | gpl (?:version )?v?2(?: 0)?
gpl-3 | gpl | gpl (?:version )?v?3(?: 0)?
gfdl | free documentation | gnu free documentation licen[sc]e(?: (?:version |v)?1(?: [123])?)?
apache-1.1 | apache | apache (?:software )?licen[sc]e (?:version )?v?1 1
apache-2 | apache | apache (?:software )?licen[sc]e (?:version )?v?2(?: 0)?(?! clause )
apache-2 | apache 2 | apache 2(?: 0)? licen[sc]ed?
mit-0 | mit no attribution | mit no attribution licen[sc]e
mit | mit licen | mit licen[sc]ed?
mit | expat | expat licen[sc]ed?
x11 | x11 licen | x11 licen[sc]ed?
bsd-2 | bsd | (?:2|two) clause bsd licen[sc]ed?
bsd-2 | simplified bsd | simplified bsd licen[sc]ed?
bsd-3 | bsd | (?:3|three) clause bsd licen[sc]ed?
bsd-3 | new bsd | new bsd licen[sc]ed?
bsd-4 | bsd | (?:4|four) clause bsd licen[sc]ed?
bsd | bsd licen | bsd licen[sc]ed?
0bsd | zero clause bsd | zero clause bsd licen[sc]ed?
isc | isc licen | isc licen[sc]ed?
mpl-1.1 | mozilla public | mozilla public licen[sc]e (?:version )?(?:v ?)?1 1
mpl-2 | mozilla public | mozilla public licen[sc]e (?:version )?(?:v ?)?2(?: 0)?
mpl | mozilla public | mozilla public licen[sc]e
epl-1 | eclipse public | eclipse public licen[sc]e (?:version )?v?1(?: 0)?
epl-2 | eclipse public | eclipse public licen[sc]e (?:version )?v?2(?: 0)?
epl | eclipse public | eclipse public licen[sc]e
cddl | common development and distribution | common development and distribution licen[sc]e(?: (?:version )?v?1(?: [01])?)?
cpl-1 | common public | common public licen[sc]e(?: (?:version )?v?1(?: 0)?)?
eupl | european union public | european union public licen[sc]e(?: (?:version )?v?1(?: [12])?)?
artistic-2 | artistic | artistic licen[sc]e (?:version )?v?2(?: 0)?
artistic | artistic licen | artistic licen[sc]e
bsl-1 | boost software | boost software licen[sc]e(?: (?:version )?v?1(?: 0)?)?
busl-1.1 | business source | business source licen[sc]e(?: (?:version )?v?1(?: 1)?)?
zlib | zlib | zlib(?: libpng)? licen[sc]ed?
psf-2 | python software foundation | python software foundation licen[sc]e(?: (?:version )?v?2(?: 0)?)?
ofl-1.1 | open font | (?:sil )?open font licen[sc]e(?: (?:version )?v?1(?: 1)?)?
odbl-1 | open database | open database licen[sc]e(?: (?:version )?v?1(?: 0)?)?
unlicense | unlicense | the unlicense
wtfpl | do what the | do what the (?:fuck|hell) you want to public licen[sc]e
sspl-1 | server side public | server side public licen[sc]e(?: (?:version )?v?1(?: 0)?)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | creative commons zero | creative commons zero(?: v?1 0)?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by | creative commons | creative commons attribution
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4] 0)?
cc-by-nd | cc by nd | cc by nd(?: [1-4] 0)?
cc-by-sa | cc by sa | cc by sa(?: [1-4] 0)?
cc-by | cc by | cc by(?: [1-4] 0)?(?! (?:nc|nd|sa) )
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by | creativecommons org | creativecommons org licenses by
cc0 | creativecommons org | creativecommons org publicdomain zero
apache-2 | apache org | apache org licenses license 2 0
bsl-1 | boost org | boost org license 1 0
unlicense | unlicense org | unlicense org
public-domain | public domain | (?:dedicated to|placed in(?:to)?|released into) the public domain
"""

#: label | words that every match holds | passage that stands only in the licence itself or its notice.
PASSAGES = """
mit-0 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files (?:[^ ]+ ){1,60}?furnished to do so the software is provided
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsl-1 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
0bsd | permission to use copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
isc | permission to use copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4 | all advertising materials | redistribution and use in source and binary forms (?:[^ ]+ ){1,150}?all advertising materials mentioning features (?:[^ ]+ ){1,80}?endorse or promote products
bsd-3 | endorse or promote | redistribution and use in source and binary forms (?:[^ ]+ ){1,150}?endorse or promote products
bsd-2 | redistribution and use | redistribution and use in source and binary forms (?:[^ ]+ ){1,90}?provided with the distribution this software is provided
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
agpl-3 | affero | gnu affero general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 | lesser general public | gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3 | lesser general public | gnu lesser general public license as published by the free software foundation (?:either )?version 3
gpl-2 | general public license as | gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3 | general public license as | gnu general public license as published by the free software foundation (?:either )?version 3
zlib | without any express or implied warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | verbatim or modified copies | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed
cc0 | associated a work with this deed | the person who associated a work with this deed has dedicated the work to the public domain
"""

#: label | words that every match holds | short name or SPDX id, which names a licence only where one is announced.
SHORT_NAMES = """
mit-0 | mit 0 | mit 0
mit | mit | mit
apache-1.1 | apache 1 1 | apache 1 1
apache-2 | apache 2 | apache v?2(?: 0)?
apache-2 | apache v2 | apache v2(?: 0)?
apache | apache | apache
bsd-2 | bsd 2 clause | bsd 2 clause
bsd-3 | bsd 3 clause | bsd 3 clause
bsd-4 | bsd 4 clause | bsd 4 clause
0bsd | 0bsd | 0bsd
bsd | bsd | bsd
isc | isc | isc
x11 | x11 | x11
zlib | zlib | zlib
agpl-3 | agplv3 | agplv3
lgpl-3 | lgplv3 | lgplv3
gpl-2 | gplv2 | gplv2
gpl-3 | gplv3 | gplv3
lgpl | lgpl | lgpl
gpl | gpl | gpl
mpl-1.1 | mpl 1 1 | mpl 1 1
mpl-2 | mpl 2 | mpl 2(?: 0)?
epl-1 | epl 1 | epl 1(?: 0)?
epl-2 | epl 2 | epl 2(?: 0)?
cddl | cddl | cddl(?: 1 [01])?
cpl-1 | cpl 1 | cpl 1(?: 0)?
eupl | eupl | eupl(?: 1 [12])?
artistic-2 | artistic 2 | artistic 2(?: 0)?
bsl-1 | bsl 1 | bsl 1(?: 0)?
busl-1.1 | busl 1 1 | busl 1 1
psf-2 | psf 2 | psf 2(?: 0)?
ofl-1.1 | ofl 1 1 | ofl 1 1
odbl-1 | odbl | odbl(?: 1 0)?
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
sspl-1 | sspl 1 | sspl 1(?: 0)?
"""

#: What announces a short name: words of licensing, then perhaps other short names up to "or" or "and".
_OTHER = ("(?:(?:mit|apache|bsd|0bsd|isc|x11|zlib|[al]?gpl|[al]?gplv[23]|mpl|epl|cddl|cpl|eupl|artistic|bsl|cc0|ofl|unlicense|wtfpl"
          "|licen[sc]e|clause|only|later|the|or|and|v?[0-9]) )")
ANNOUNCED = ("(?:licen[sc]es?|identifier|(?:licen[sc]ed|released|distributed|published|available|provided) under)"
             f" (?:(?:the|either) )?(?:{_OTHER}{f'{_OTHER}?' * 8}(?:or|and) (?:the )?)?")

#: How surely a phrase around the name licenses the text itself: pattern before the name, score.
PHRASINGS = (
    ("(?:is |are )?(?:dual )?licen[sc]ed under (?:the |an? )?(?:terms of (?:the )?)?", 1.0),
    ("(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?", 0.95),
    ("(?:subject to|under) the (?:terms (?:and conditions )?of the )?", 0.9),
    ("", 0.7),
)

BASE_SCORE = 0.9


def _table(lines: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in lines.strip().splitlines()]


def signature_rules(licences: str = LICENCES) -> list[tuple[int, str, str, str, float]]:
    """Passages, every phrasing of every licence name and short names, as (priority, label, keyword, pattern, score).

    Passages of a licence come first, a fuller phrasing before a barer one and a specific name before
    a general one, so the first rule to match a passage is the one that says most about it.
    """
    rules = [(label, keyword, f"(?<= ){passage}(?= )", 1.0) for label, keyword, passage in _table(PASSAGES)]
    rules += [(label, keyword, f"(?<= ){before}{name}(?= )", score)
              for before, score in PHRASINGS for label, keyword, name in _table(licences)]
    # The name is matched first, so that what stands before it is only looked at there.
    rules += [(label, keyword, f"(?<= ){name}(?= )(?<= {ANNOUNCED}{name})", 0.8) for label, keyword, name in _table(SHORT_NAMES)]
    return [(priority, *rule) for priority, rule in enumerate(rules)]


FOUND = "array<struct<label:string,score:double,begin:int,end:int>>"


def _spans(text: Column, rule: Column) -> Column:
    """Each match of a rule with where it begins and ends."""
    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.length(piece["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            rule["label"].alias("label"), rule["score"].alias("score"), begin.alias("begin"), end.alias("end")))).alias("spans"))

    matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    pieces = F.zip_with(F.slice(F.split(text, rule["pattern"]), F.lit(1), F.size(matches)), matches,
                        lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("spans")), add)["spans"]


def _claims(text: Column, rules: Column) -> Column:
    """Run the rules in order; a match counts unless it lies inside that of an earlier rule."""
    def run(found: Column, rule: Column) -> Column:
        new = lambda: F.filter(_spans(text, rule), lambda x: ~F.exists(found, lambda f: (f["begin"] <= x["begin"]) & (f["end"] >= x["end"])))
        return F.when(F.regexp_like(text, rule["pattern"]), F.concat(found, new())).otherwise(found)

    return F.aggregate(rules, F.array().cast(FOUND), run)


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after another."""
    def fits(word: Column, i: Column) -> Column:
        out = word == phrase[0]
        for k in range(1, len(phrase)):
            out = out & F.coalesce(F.get(words, i + k) == phrase[k], F.lit(False))
        return out

    return F.filter(F.transform(words, lambda word, i: F.when(fits(word, i), i)), lambda i: i.isNotNull())


def scan_licenses(documents: DataFrame, licences: str = LICENCES, into: str = "licenses") -> DataFrame:
    """Add the licences that each `text` names, as the struct column `into`.

    Words are runs of ASCII letters and digits and of any other non-ASCII characters, A-Z in lower
    case. The struct has `n_words`, `n_base` (places of the base phrases), `first_word` and
    `last_word` (smallest and largest start of those, else null), `base_labels`, `labels` (base ones
    and those of the signature rules) and `score` (of the surest finding, 0 without one).

    Signatures are passages of the licences, their names and URLs, and short names and SPDX ids where a
    licence is announced. A rule runs only on texts that hold its keyword. Rules run by priority; a
    match inside that of an earlier rule isn't reported again, one that only overlaps it is. Base
    labels always stay. All of it is one projection of built-in functions.

    Needs `text`; other columns pass through, except one named like `into`. Null and empty texts
    have no words and no labels. Repeated rows are judged alike; an empty table stays empty.
    """
    plain = F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    signatures = signature_rules(licences)
    # Keywords start with a word, so they are looked for at blanks only.
    any_keyword = f" (?:{'|'.join(sorted({keyword for _, _, keyword, _, _ in signatures}))})"
    rules = F.array(*[F.struct(F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(score).alias("score"))
                      for priority, label, keyword, pattern, score in signatures])
    none = F.array().cast(FOUND)

    def scan(text: Column) -> Column:
        holds = [F.contains(text, F.lit(f" {phrase} ")) for phrase, _ in BASE_PHRASES]
        any_base = holds[0] | holds[1] | holds[2]
        base = F.array_compact(F.array(*[F.when(held, F.lit(label)) for held, (_, label) in zip(holds, BASE_PHRASES)]))
        places = F.when(any_base, let(F.split(F.trim(text), " "), lambda words: F.concat(
            *[_places(words, phrase.split()) for phrase, _ in BASE_PHRASES])))
        gate = F.regexp_like(text, F.lit(any_keyword))
        found = F.when(gate, let(F.filter(rules, lambda r: F.contains(text, r["keyword"])), lambda active: _claims(text, active)))
        return let(F.struct(base.alias("base"), places.alias("places"), F.coalesce(found, none).alias("found")), lambda x: F.struct(
            F.regexp_count(text, F.lit("[^ ]+")).cast("long").alias("n_words"),
            F.coalesce(F.size(x["places"]), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(x["places"]).cast("long").alias("first_word"),
            F.array_max(x["places"]).cast("long").alias("last_word"),
            F.array_join(F.array_sort(x["base"]), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(F.concat(x["base"], F.transform(x["found"], lambda f: f["label"])))), ",").alias("labels"),
            F.greatest(F.coalesce(F.array_max(F.transform(x["found"], lambda f: f["score"])), F.lit(0.0)),
                       F.when(F.size(x["base"]) > 0, BASE_SCORE).otherwise(0.0)).alias("score")))

    return documents.withColumn(into, let(F.concat(F.lit(" "), F.trim(plain), F.lit(" ")), scan))
