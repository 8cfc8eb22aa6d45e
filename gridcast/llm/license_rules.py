"""License detection by ordered signature rules, as DataFrame expressions.

A *signature* is a phrase that names a license, or a sentence that only its text has. It starts with a trigger word, and
signatures are only tried where their trigger stands in a text that has a license
keyword, so the hundreds of patterns cost nothing in ordinary prose. Of signatures
that match the same words, the first in the list wins. A detection that lies inside
a longer one is suppressed: "lesser general public license" is not also "general
public license".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words, which are runs of ASCII letters, digits and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every signature has one of these in it; texts without them are not searched.
KEYWORD = ("(?i)licen[cs]|gpl|wtfpl|bsd|creative|(?<![a-z0-9])(?:cc|mpl)|hereby|redistribution|contributors|unencumbered"
           "|advertising[^a-z0-9]+materials|plainly[^a-z0-9]+marked"
           "|(?:under|of|the)[^a-z0-9]+(?:mit|expat|apache|isc|zlib|epl)(?![a-z0-9])")
#: Most words that one signature spans.
SPAN = 18

#: Phrases whose every place is reported, with their labels.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Names of license families, as patterns over words joined by single spaces, and their labels.
NAMES = {
    "apache(?: software)? license(?: version)? 2(?: 0)?": "apache-2", "apache(?: software)? license(?: version)? 1 1": "apache-1.1",
    "mit(?: x11)? license": "mit", "expat license": "mit", "isc license": "isc", "zlib license": "zlib",
    "bsd 2 clause(?: license)?": "bsd-2-clause", "simplified bsd license": "bsd-2-clause",
    "bsd 3 clause(?: license)?": "bsd-3-clause", "new bsd license": "bsd-3-clause", "modified bsd license": "bsd-3-clause",
    "bsd 4 clause(?: license)?": "bsd-4-clause", "bsd license": "bsd",
    "gnu general public license": "gpl", "gnu gpl": "gpl", "general public license": "gpl", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl",
    "gnu lesser general public license": "lgpl", "lesser general public license": "lgpl", "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl", "affero general public license": "agpl", "gnu free documentation license": "gfdl",
    "mozilla public license(?: version)?(?: [12](?: [01])?)?": "mpl", "eclipse public license(?: v(?:ersion)?)?(?: [12] ?0?)?": "epl",
    "common development and distribution license": "cddl", "common public license": "cpl", "artistic license(?: 2 0)?": "artistic",
    "boost software license": "boost", "academic free license": "afl", "open software license": "osl",
    "european union public licen[cs]e": "eupl", "microsoft public license": "ms-pl", "python software foundation license": "python",
    "php license": "php", "ruby license": "ruby", "openssl license": "openssl", "unlicense": "unlicense", "wtfpl": "wtfpl",
    "sil open font license": "ofl", "open font license": "ofl", "open database license": "odbl", "server side public license": "sspl",
    "business source license": "busl", "elastic license": "elastic", "vim license": "vim", "postgresql license": "postgresql",
    "2 clause bsd(?: license)?": "bsd-2-clause", "3 clause bsd(?: license)?": "bsd-3-clause",
    "mpl(?: v(?:ersion)?)? [12](?: [01])?": "mpl", "cc0(?: 1 0)?": "cc0",
}
#: Short names that mean a license only after a grant; alone they are other words or products.
SHORT = {
    "mit": "mit", "expat": "mit", "apache(?: v(?:ersion)?)? ?v?2(?: 0)?": "apache-2", "isc": "isc", "zlib": "zlib", "bsd": "bsd",
    "mpl": "mpl", "epl(?: v?[12](?: 0)?)?": "epl",
}
#: Sentences of the licenses themselves, which often stand without a name.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of th(?:is|e) software": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of the font software": "ofl",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "boost",
    "redistribution and use in source and binary forms": "bsd",
    "neither the name of (?:[^ ]+ ){1,8}nor the names of its contributors": "bsd-3-clause",
    "all advertising materials mentioning features or use of this software": "bsd-4-clause",
    "with or without fee is hereby granted provided that the above copyright notice": "isc",
    "altered source versions must be plainly marked as such": "zlib",
    "free and unencumbered software released into the public domain": "unlicense",
}
#: Versions that follow the families numbered by them.
VERSIONED = {"gpl": (1, 2, 3), "lgpl": (2, 3), "agpl": (1, 3)}
#: Wordings that grant a license by its name, and how sure each makes a detection.
GRANTS = {
    "licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{}": 1.0, "released under (?:the )?(?:terms of (?:the )?)?{}": 1.0,
    "distributed under (?:the )?(?:terms of (?:the )?)?{}": 1.0, "available under (?:the )?(?:terms of (?:the )?)?{}": 0.95,
    "under (?:the )?(?:terms of (?:the )?)?{}": 0.9, "{}": 0.7,
}
#: Short identifiers that follow "spdx license identifier".
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "isc": "isc", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "gpl [123] 0(?: only| or later)?": "gpl", "lgpl [23] [01](?: only| or later)?": "lgpl", "agpl 3 0(?: only| or later)?": "agpl",
    "mpl 2 0": "mpl", "epl [12] 0": "epl", "cc0 1 0": "cc0", "unlicense": "unlicense", "bsl 1 0": "boost", "zlib": "zlib",
}


def signatures() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: trigger word, pattern, label and certainty."""
    rules = [(f"spdx license identifier {i}", label, 1.0) for i, label in IDENTIFIERS.items()]
    names = [(f"{n}(?: v(?:ersion)?)? ?v?{v}(?: [0-9])?", f"{label}-{v}")
             for n, label in NAMES.items() for v in VERSIONED.get(label, ())] + list(NAMES.items())
    parts = {"by": "by", "by sa": "by-sa", "by nd": "by-nd", "by nc": "by-nc", "by nc sa": "by-nc-sa", "by nc nd": "by-nc-nd"}
    names += [(f"cc {p}(?: [1-4] 0)?", f"cc-{label}") for p, label in parts.items()]
    names += [("creative commons (?:zero|cc0)", "cc0"), ("creative commons attribution", "cc-by")]
    names += [(f"creative commons attribution {w}", f"cc-by-{label}") for w, label in (
        ("share ?alike", "sa"), ("no ?deriv(?:ative)?s", "nd"), ("non ?commercial", "nc"), ("non ?commercial share ?alike", "nc-sa"))]
    rules += [(grant.format(name), label, sure) for grant, sure in GRANTS.items() for name, label in names]
    rules += [(grant.format(name) + "(?: licen[cs]e)?(?! licen[cs])", label, sure)
              for grant, sure in GRANTS.items() if grant != "{}" for name, label in SHORT.items()]
    rules += [(sentence, label, 1.0) for sentence, label in SENTENCES.items()]
    out = []
    for pattern, label, sure in rules:
        first = pattern.split(" ")[0].split("(")[0]
        joined = [f"{first}{v}{number}" for v in ("", "v") for number in VERSIONED.get(first, ())]
        for trigger in dict.fromkeys((first.replace("[cs]", "c"), first.replace("[cs]", "s"), *joined)):
            out.append((trigger, pattern, label, sure))
    return out


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _words_matched(context: Column, pattern: Column) -> Column:
    """How many words at the start of ``context`` match ``pattern``."""
    match = F.regexp_substr(context, F.concat(F.lit("^(?:"), pattern, F.lit(")(?= |$)")))
    return F.coalesce(F.length(match) - F.length(F.replace(match, F.lit(" "), F.lit(""))) + 1, F.lit(0)).cast("long")


def detect_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the licenses that each text names, over its whole length.

    New columns, replacing columns so named: ``n_words``; ``phrases``, every place of a
    phrase in ``BASE`` (``start``, the number of its first word from 0, and ``label``);
    and ``detections``, the signatures found and not suppressed (``start``, ``length``
    in words, ``label`` and ``sure``, from 0 to 1). Both are in text order. A null or
    empty text has no words and empty arrays. Case differences of A-Z and everything
    between words are ignored. Each row is judged by itself, so repeated rows agree.
    """
    df = df.drop("n_words", "phrases", "detections")
    by_trigger: dict[str, list[dict]] = {p.split(" ")[0]: [] for p in BASE}
    for rank, (trigger, pattern, label, sure) in enumerate(signatures()):
        by_trigger.setdefault(trigger, []).append({"rank": rank, "pattern": pattern, "label": label, "sure": sure})
    rules = F.from_json(F.lit(json.dumps(by_trigger)),
                        "map<string, array<struct<rank int, pattern string, label string, sure double>>>")

    def place(word: Column, i: Column) -> Column:
        context = _lower(F.array_join(F.slice("_words", i + 1, SPAN), " "))
        return F.when(_lower(word).isin(*by_trigger), F.struct(i.cast("long").alias("start"), context.alias("context")))

    def signature(context: Column) -> Column:
        """The longest signature at the start of ``context``, then the first in the list."""
        tried = F.transform(F.element_at(rules, F.substring_index(context, " ", 1)), lambda r: F.struct(
            _words_matched(context, r["pattern"]).alias("length"),
            (-r["rank"]).alias("order"), r["label"].alias("label"), r["sure"].alias("sure")))
        return F.array_max(tried)

    def phrase(context: Column) -> Column:
        return F.coalesce(*[F.when(F.concat(context, F.lit(" ")).startswith(f"{p} "), F.lit(label)) for p, label in BASE.items()])

    def inside(d: Column, i: Column) -> Column:
        """Whether an earlier detection reaches the end of this one; only the last ``SPAN`` can."""
        earlier = F.slice("_found", F.greatest(i - SPAN, F.lit(0)) + 1, F.least(i, F.lit(SPAN)))
        return F.exists(earlier, lambda e: e["start"] + e["length"] >= d["start"] + d["length"])

    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), GAP), lambda w: w != "")
    places = F.when(F.col(text).rlike(KEYWORD), F.filter(
        F.transform("_words", place), lambda p: p["context"].rlike(KEYWORD)))
    read = df.withColumn("_words", words).withColumn("_places", places)
    found = F.transform("_places", lambda p: F.struct(p["start"].alias("start"), signature(p["context"]).alias("rule")))
    found = F.transform(F.filter(found, lambda f: f["rule"]["length"] > 0), lambda f: F.struct(
        f["start"].alias("start"), *(f["rule"][c].alias(c) for c in ("length", "label", "sure"))))
    phrases = F.transform("_places", lambda p: F.struct(p["start"].alias("start"), phrase(p["context"]).alias("label")))
    return read.withColumn("_found", found).select(
        *(f"`{c}`" for c in df.columns), F.size("_words").cast("long").alias("n_words"),
        F.coalesce(F.filter(phrases, lambda p: p["label"].isNotNull()), F.array()).alias("phrases"),
        F.coalesce(F.filter("_found", lambda d, i: ~inside(d, i)), F.array()).alias("detections"))
