"""License scan: ordered signature rules gated by keywords, with overlapping detections resolved.

A rule is a regular expression over the text's words (ASCII letters in lower
case, one space between words), a label, a priority and the keywords without
which it can't match. One Aho-Corasick pass finds the keywords of a text, and
only the rules they open are run. A detection whose interval lies inside that
of a detection with a higher priority, or with the same priority and a longer
interval, is suppressed; detections of the plain phrase rules always stay.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.shared import lower_ascii, map_columns, table

PLAIN, NAMED, VERSIONED, NOTICE, IDENTIFIER = 1, 2, 3, 4, 5

#: Phrases that always count: words, label.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))

#: Licenses: label stem, pattern of the name in words, versions, keyword of the name.
FAMILIES = (
    ("agpl", r"(?:gnu )?affero general public licen[cs]e|(?:gnu )?agpl", ("1.0", "3.0"), ("affero", "agpl")),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl", ("2.0", "2.1", "3.0"),
     ("lesser", "library general", "lgpl")),
    ("gpl", r"gnu general public licen[cs]e|gnu gpl|gpl", ("1.0", "2.0", "3.0"), ("gnu", "gpl")),
    ("gfdl", r"gnu free documentation licen[cs]e|gfdl", ("1.1", "1.2", "1.3"), ("documentation", "gfdl")),
    ("apache", r"apache (?:software )?licen[cs]e", ("1.0", "1.1", "2.0"), ("apache",)),
    ("mpl", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0"), ("mozilla", "mpl")),
    ("epl", r"eclipse public licen[cs]e", ("1.0", "2.0"), ("eclipse", "epl")),
    ("eupl", r"european union public licen[cs]e|eupl", ("1.0", "1.1", "1.2"), ("european", "eupl")),
    ("cddl", r"common development and distribution licen[cs]e|cddl", ("1.0", "1.1"), ("common development", "cddl")),
    ("cpl", r"common public licen[cs]e", ("1.0",), ("common public", "cpl")),
    ("osl", r"open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0"), ("open software", "osl")),
    ("afl", r"academic free licen[cs]e", ("1.1", "1.2", "2.0", "2.1", "3.0"), ("academic", "afl")),
    ("artistic", r"artistic licen[cs]e", ("1.0", "2.0"), ("artistic",)),
    ("bsl", r"boost software licen[cs]e", ("1.0",), ("boost", "bsl")),
    ("busl", r"business source licen[cs]e", ("1.1",), ("business", "busl")),
    ("ofl", r"(?:sil )?open font licen[cs]e", ("1.0", "1.1"), ("open font", "ofl")),
    ("psf", r"python software foundation licen[cs]e|psf licen[cs]e", ("2.0",), ("python", "psf")),
    ("zpl", r"zope public licen[cs]e", ("1.1", "2.0", "2.1"), ("zope", "zpl")),
    ("odbl", r"open (?:data commons open )?database licen[cs]e|odbl", ("1.0",), ("database", "odbl")),
    ("cecill", r"cecill(?: free software)?(?: licen[cs]e)?", ("1.0", "1.1", "2.0", "2.1"), ("cecill",)),
    ("cc-by-nc-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)",
     ("2.0", "2.5", "3.0", "4.0"), ("cc", "creative commons")),
    ("cc-by-nc-sa", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)",
     ("2.0", "2.5", "3.0", "4.0"), ("cc", "creative commons")),
    ("cc-by-nc", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)", ("2.0", "2.5", "3.0", "4.0"),
     ("cc", "creative commons")),
    ("cc-by-nd", r"(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv\w*)", ("2.0", "2.5", "3.0", "4.0"),
     ("cc", "creative commons")),
    ("cc-by-sa", r"(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)", ("2.0", "2.5", "3.0", "4.0"),
     ("cc", "creative commons")),
    ("cc-by", r"(?:cc|creative commons) (?:by|attribution)", ("2.0", "2.5", "3.0", "4.0"), ("cc", "creative commons")),
    ("cc0", r"cc0|creative commons (?:zero|0)", ("1.0",), ("cc0", "creative")),
    ("mit", r"mit licen[cs]e|expat licen[cs]e", (), ("mit licen", "expat")),
    ("isc", r"isc licen[cs]e", (), ("isc",)),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", (), ("zlib",)),
    ("unlicense", r"unlicense", (), ("unlicense",)),
    ("wtfpl", r"wtfpl", (), ("wtfpl",)),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e", (), ("bsd",)),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) licen[cs]e", (), ("bsd",)),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd) licen[cs]e", (), ("bsd",)),
    ("0bsd", r"0bsd|zero clause bsd licen[cs]e", (), ("0bsd", "zero clause")),
    ("ncsa", r"university of illinois ncsa(?: open source)? licen[cs]e", (), ("ncsa",)),
    ("postgresql", r"postgresql licen[cs]e", (), ("postgresql",)),
    ("openssl", r"openssl licen[cs]e", (), ("openssl",)),
    ("vim", r"vim licen[cs]e", (), ("vim",)),
)

#: Labels that are short names as well, but mean other things too: leagues, ranks, airports, a helicopter.
#: They count only beside a word such as "license" or a version.
AMBIGUOUS = frozenset({"apache", "mpl", "epl", "cpl", "osl", "afl", "bsl", "busl", "ofl", "zpl"})

#: Sentences of license texts that name no license: pattern, label, keyword.
SENTENCES = (
    (r"permission is hereby granted free of charge to any person obtaining a copy", "mit", "hereby granted"),
    (r"permission to use copy modify and or distribute this software for any purpose", "isc", "permission to use"),
    (r"redistribution and use in source and binary forms with or without modification", "bsd", "redistribution"),
    (r"neither the name of [^ ]+(?: [^ ]+){0,12} nor the names of (?:its|their) contributors", "bsd-3-clause",
     "neither the name"),
    (r"this is free and unencumbered software released into the public domain", "unlicense", "unencumbered"),
    (r"everyone is permitted to copy and distribute verbatim", "gpl", "verbatim"),
    (r"dedicated to the public domain", "public-domain", "public domain"),
    (r"all rights reserved", "proprietary", "rights reserved"),
)


class Rule(NamedTuple):
    name: str
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def license_rules() -> list[Rule]:
    """All rules: each license by name, version, notice, identifier tag and address, then phrases and sentences."""
    rules = [Rule(f"phrase:{words}", label, PLAIN, (words,), words) for words, label in PHRASES]
    for stem, name, versions, keywords in FAMILIES:
        tag = " ".join(re.split(r"[^a-z0-9]+", stem))
        beside = rf"{name}|{stem} licen[cs]ed?|licen[cs]e {stem}" if stem in AMBIGUOUS else name
        called = rf"{name}|{stem}" if stem in AMBIGUOUS else name
        rules += [
            Rule(f"name:{stem}", stem, NAMED, keywords, beside),
            Rule(f"notice:{stem}", stem, NOTICE, keywords,
                 rf"(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:{called})"),
            Rule(f"tag:{stem}", stem, IDENTIFIER, ("spdx",), rf"spdx license identifier {tag}"),
            Rule(f"address:{stem}", stem, IDENTIFIER, ("opensource",), rf"opensource org licenses {tag}"),
        ]
        for version in versions:
            v = version.replace(".", " ")
            short = rf"{v.removesuffix(' 0')}(?: 0)?" if v.endswith(" 0") else v
            rules += [
                Rule(f"version:{stem}-{version}", f"{stem}-{version}", VERSIONED, keywords,
                     rf"(?:{name})(?: licen[cs]e)? (?:as published by the free software foundation )?"
                     rf"(?:either )?(?:version |v ?)?{short}|"
                     rf"(?:{called})(?:(?: licen[cs]e)? (?:version |v ?)|v){short}|{tag}(?: licen[cs]e)? {v}"),
                Rule(f"tag:{stem}-{version}", f"{stem}-{version}", IDENTIFIER, ("spdx",),
                     rf"spdx license identifier {tag} {v}"),
            ]
    rules += [Rule(f"sentence:{k}", label, NOTICE, (word,), pattern)
              for k, (pattern, label, word) in enumerate(SENTENCES)]
    return rules


#: Characters outside words: ASCII other than digits and letters.
_GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _word_count(text: str) -> int:
    inside = _WORD_BYTE[np.frombuffer(text.encode(), np.uint8)]
    return int(inside[:1].sum() + np.count_nonzero(inside[1:] > inside[:-1]))


def suppress_contained(found: list[tuple]) -> list[tuple]:
    """Drop detections inside a better one; ``found`` holds (first, end, rule), ends exclusive.

    In order of their starts, longest first, a detection lies inside an
    earlier one if that one ends no sooner. So the furthest end for each
    priority decides. Phrase rules stay and suppress nothing.
    """
    kept, ends = [], [0] * (IDENTIFIER + 1)
    for first, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority, x[2].name)):
        if rule.priority == PLAIN:
            kept.append((first, end, rule))
        elif max(ends[rule.priority:]) < end:
            kept.append((first, end, rule))
            ends[rule.priority] = end
    return sorted(kept, key=lambda x: (x[0], x[1], x[2].name))


def _scanner(rules: list[Rule]):
    gate = ahocorasick.Automaton()
    opened: dict[str, list[int]] = {}
    for k, rule in enumerate(rules):
        for word in rule.keywords:
            opened.setdefault(word.split()[0], []).append(k)
    for word, ks in opened.items():
        gate.add_word(word, ks)
    gate.make_automaton()
    patterns = [re.compile(rf"(?<![^ ])(?:{r.pattern})(?![^ ])") for r in rules]

    def scan(ids: list, texts: list) -> list:
        counts, detections = [], []
        for text in texts:
            text = lower_ascii(text or "")
            counts.append(_word_count(text))
            run = {k for _, ks in gate.iter(text) for k in ks}
            found = []
            if run:
                words = _GAP.sub(" ", text).strip(" ")
                for k in sorted(run):
                    rule = rules[k]
                    if not any(w in words for w in rule.keywords):
                        continue
                    first = at = 0
                    for m in patterns[k].finditer(words):
                        first += words.count(" ", at, m.start())
                        at = m.start()
                        found.append((first, first + m[0].count(" ") + 1, rule))
            detections.append([(r.name, r.label, r.priority, a, b) for a, b, r in suppress_contained(found)])
        return [ids, counts, [[dict(zip(("rule", "label", "priority", "first_word", "end_word"), d)) for d in ds]
                              for ds in detections]]

    return scan


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] | None = None) -> DataFrame:
    """License detections of every text: ``<id_col>, n_words, detections``.

    ``detections`` is an array of (rule, label, priority, first_word,
    end_word), words counted from 0, ends exclusive, in order. A NULL text is
    like an empty one: no words, no detections. Repeated rows give repeated
    rows, an empty table an empty one.
    """
    rules = rules or license_rules()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("detections", T.ArrayType(T.StructType([
            T.StructField("rule", T.StringType()), T.StructField("label", T.StringType()),
            T.StructField("priority", T.IntegerType()), T.StructField("first_word", T.LongType()),
            T.StructField("end_word", T.LongType())])))])
    return map_columns(docs.select(id_col, text_col), lambda: _scanner(rules), schema)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named in every document: word count, plain phrases with their places, labels and a score.

    The score is the best kept detection's priority as a share of the highest (0 without one).
    """
    found = scan_licenses(table(spark, source_dir, "documents"))
    plain = F.filter("detections", lambda d: d.priority == PLAIN)
    starts = F.transform(plain, lambda d: d.first_word)
    labels = lambda ds: F.array_join(F.array_sort(F.array_distinct(F.transform(ds, lambda d: d.label))), ",")
    best = F.array_max(F.transform("detections", lambda d: d.priority))
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(plain).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(best / F.lit(float(IDENTIFIER)), F.lit(0.0)).alias("score"))
