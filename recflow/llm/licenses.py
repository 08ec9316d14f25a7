"""License detection by ordered rules."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always give their label, where their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label; a word that every form of the name has, with what the name looks like; SPDX identifier; web address.
# All are matched in lower-case text.  ``V`` stands for the text between a name and its version number.
V = r"(?:,? (?:version |v\.? ?)?|-)"
# The same after an abbreviation, as in GPLv3.
A = r"(?:,? (?:version |v\.? ?)?|-?v?)"
LICENSES = [
    ("0bsd", {"bsd": r"(?:zero-clause bsd|bsd zero clause|0bsd)(?: license)?"}, "0bsd", "opensource.org/licenses/0bsd"),
    ("afl-3.0", {"academic free license": rf"academic free license{V}3\.0"}, "afl-3.0", "opensource.org/licenses/afl-3.0"),
    ("agpl-3.0", {"affero general public license": rf"(?:gnu )?affero general public license{V}3(?:\.0)?", "agpl": rf"(?:gnu )?agpl{A}3(?:\.0)?"}, "agpl-3.0", "gnu.org/licenses/agpl"),
    ("apache-1.1", {"apache": rf"apache (?:software )?license{V}1\.1"}, "apache-1.1", "apache.org/licenses/license-1.1"),
    ("apache-2.0", {"apache": rf"apache (?:software )?license{V}2(?:\.0)?|apache[ -]2(?:\.0)?(?: license)?"}, "apache-2.0", "apache.org/licenses/license-2.0"),
    ("artistic-2.0", {"artistic license": r"artistic license,? ?(?:version )?2\.0"}, "artistic-2.0", "opensource.org/licenses/artistic-2.0"),
    ("blueoak-1.0.0", {"blue oak model license": r"blue oak model license(?: 1\.0\.0)?"}, "blueoak-1.0.0", "blueoakcouncil.org/license/1.0.0"),
    ("bsd", {"bsd": r"bsd(?:-style)? license"}, "bsd", "opensource.org/licenses/bsd-license"),
    ("bsd-2-clause", {"bsd": r"(?:simplified|freebsd|2-clause|two-clause) bsd license|bsd[ -]2[ -]clause(?: license)?"}, "bsd-2-clause", "opensource.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", {"bsd": r"(?:new|modified|revised|3-clause|three-clause) bsd license|bsd[ -]3[ -]clause(?: license)?"}, "bsd-3-clause", "opensource.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", {"bsd": r"(?:original|4-clause|four-clause) bsd license|bsd[ -]4[ -]clause(?: license)?"}, "bsd-4-clause", "spdx.org/licenses/bsd-4-clause"),
    ("bsl-1.0", {"boost software license": r"boost software license(?:,? (?:version )?1\.0)?"}, "bsl-1.0", "boost.org/license_1_0"),
    ("busl-1.1", {"business source license": r"business source license(?:,? (?:version )?1\.1)?"}, "busl-1.1", "mariadb.com/bsl11"),
    ("cc-by-3.0", {"cc by": r"cc by[ -]3\.0", "cc-by": r"cc-by[ -]3\.0", "creative commons": r"creative commons attribution[ -]3\.0"}, "cc-by-3.0", "creativecommons.org/licenses/by/3.0"),
    ("cc-by-4.0", {"cc by": r"cc by[ -]4\.0", "cc-by": r"cc-by[ -]4\.0", "creative commons": r"creative commons attribution[ -]4\.0"}, "cc-by-4.0", "creativecommons.org/licenses/by/4.0"),
    ("cc-by-nc-4.0", {"cc by": r"cc by-nc[ -]4\.0", "cc-by": r"cc-by-nc[ -]4\.0", "creative commons": r"creative commons attribution-noncommercial[ -]4\.0"}, "cc-by-nc-4.0", "creativecommons.org/licenses/by-nc/4.0"),
    ("cc-by-nc-nd-4.0", {"cc by": r"cc by-nc-nd[ -]4\.0", "cc-by": r"cc-by-nc-nd[ -]4\.0", "creative commons": r"creative commons attribution-noncommercial-noderivatives[ -]4\.0"}, "cc-by-nc-nd-4.0", "creativecommons.org/licenses/by-nc-nd/4.0"),
    ("cc-by-nc-sa-4.0", {"cc by": r"cc by-nc-sa[ -]4\.0", "cc-by": r"cc-by-nc-sa[ -]4\.0", "creative commons": r"creative commons attribution-noncommercial-sharealike[ -]4\.0"}, "cc-by-nc-sa-4.0", "creativecommons.org/licenses/by-nc-sa/4.0"),
    ("cc-by-nd-4.0", {"cc by": r"cc by-nd[ -]4\.0", "cc-by": r"cc-by-nd[ -]4\.0", "creative commons": r"creative commons attribution-noderivatives[ -]4\.0"}, "cc-by-nd-4.0", "creativecommons.org/licenses/by-nd/4.0"),
    ("cc-by-sa-3.0", {"cc by": r"cc by-sa[ -]3\.0", "cc-by": r"cc-by-sa[ -]3\.0", "creative commons": r"creative commons attribution-sharealike[ -]3\.0"}, "cc-by-sa-3.0", "creativecommons.org/licenses/by-sa/3.0"),
    ("cc-by-sa-4.0", {"cc by": r"cc by-sa[ -]4\.0", "cc-by": r"cc-by-sa[ -]4\.0", "creative commons": r"creative commons attribution-sharealike[ -]4\.0"}, "cc-by-sa-4.0", "creativecommons.org/licenses/by-sa/4.0"),
    ("cc0-1.0", {"cc0": r"cc0(?:[ -]1\.0)?", "creative commons": r"creative commons zero"}, "cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("cddl-1.0", {"distribution license": rf"common development and distribution license(?:{V}1\.0)?"}, "cddl-1.0", "opensource.org/licenses/cddl-1.0"),
    ("cpl-1.0", {"common public license": r"common public license(?:,? (?:version )?1\.0)?"}, "cpl-1.0", "opensource.org/licenses/cpl1.0"),
    ("ecl-2.0", {"educational community license": r"educational community license(?:,? (?:version )?2\.0)?"}, "ecl-2.0", "opensource.org/licenses/ecl-2.0"),
    ("epl-1.0", {"eclipse public license": rf"eclipse public license{V}1\.0"}, "epl-1.0", "eclipse.org/legal/epl-v10"),
    ("epl-2.0", {"eclipse public license": rf"eclipse public license{V}2\.0"}, "epl-2.0", "eclipse.org/legal/epl-2.0"),
    ("eupl-1.2", {"european union public licen": r"european union public licen[cs]e(?:,? (?:version |v\. ?)?1\.2)?"}, "eupl-1.2", "joinup.ec.europa.eu/software/page/eupl"),
    ("gfdl-1.3", {"documentation license": rf"(?:gnu )?free documentation license(?:{V}1\.3)?"}, "gfdl-1.3", "gnu.org/licenses/fdl"),
    ("gpl-2.0", {"general public license": rf"(?:gnu )?general public license{V}2(?:\.0)?", "gpl": rf"(?:gnu )?gpl{A}2(?:\.0)?"}, "gpl-2.0", "gnu.org/licenses/old-licenses/gpl-2.0"),
    ("gpl-3.0", {"general public license": rf"(?:gnu )?general public license{V}3(?:\.0)?", "gpl": rf"(?:gnu )?gpl{A}3(?:\.0)?"}, "gpl-3.0", "gnu.org/licenses/gpl"),
    ("isc", {"isc license": r"isc license"}, "isc", "opensource.org/licenses/isc"),
    ("lgpl-2.1", {"lesser general public license": rf"(?:gnu )?lesser general public license{V}2\.1", "lgpl": rf"(?:gnu )?lgpl{A}2\.1"}, "lgpl-2.1", "gnu.org/licenses/old-licenses/lgpl-2.1"),
    ("lgpl-3.0", {"lesser general public license": rf"(?:gnu )?lesser general public license{V}3(?:\.0)?", "lgpl": rf"(?:gnu )?lgpl{A}3(?:\.0)?"}, "lgpl-3.0", "gnu.org/licenses/lgpl"),
    ("mit", {"license": r"(?:mit|expat)(?:/x11)? license"}, "mit", "opensource.org/licenses/mit"),
    ("mpl-1.1", {"mozilla public license": rf"mozilla public license{V}1\.1"}, "mpl-1.1", "mozilla.org/mpl/1.1"),
    ("mpl-2.0", {"mozilla public license": rf"mozilla public license{V}2\.0", "mpl 2": r"mpl 2\.0", "mpl-2": r"mpl-2\.0"}, "mpl-2.0", "mozilla.org/mpl/2.0"),
    ("ms-pl", {"microsoft public license": r"microsoft public license"}, "ms-pl", "opensource.org/licenses/ms-pl"),
    ("odbl-1.0", {"database license": r"open (?:data commons open )?database license(?:,? ?v?1\.0)?"}, "odbl-1.0", "opendatacommons.org/licenses/odbl"),
    ("ofl-1.1", {"open font license": r"(?:sil )?open font license(?:,? (?:version )?1\.1)?"}, "ofl-1.1", "scripts.sil.org/ofl"),
    ("osl-3.0", {"open software license": rf"open software license{V}3\.0"}, "osl-3.0", "opensource.org/licenses/osl-3.0"),
    ("postgresql", {"postgresql licen": r"postgresql licen[cs]e"}, "postgresql", "opensource.org/licenses/postgresql"),
    ("psf-2.0", {"license": r"(?:python software foundation|psf) license(?:,? (?:version )?2)?"}, "psf-2.0", "docs.python.org/3/license"),
    ("unlicense", {"unlicense": r"the unlicense|unlicense\.org"}, "unlicense", "unlicense.org"),
    ("upl-1.0", {"universal permissive license": r"universal permissive license(?:,? ?v?1\.0)?"}, "upl-1.0", "opensource.org/licenses/upl"),
    ("wtfpl", {"you want to public license": r"do what the f\w{1,9} you want to public license", "wtfpl": r"wtfpl"}, "wtfpl", "wtfpl.net"),
    ("zlib", {"zlib": r"zlib(?:/libpng)? license"}, "zlib", "opensource.org/licenses/zlib"),
    ("zpl-2.1", {"zope public license": r"zope public license(?:,? (?:version )?2\.1)?"}, "zpl-2.1", "opensource.org/licenses/zpl-2.1"),
]

# Wording of the licenses themselves and of their standard notices: label; how it starts, literally; how it goes on.
# Where licenses share a beginning, the longer match decides.
FREE_OF_CHARGE = "permission is hereby granted, free of charge"
SOFTWARE_FILES = r", to any person obtaining a copy of this software and associated documentation files"
REDISTRIBUTION = "redistribution and use in source and binary forms"
ENDORSE = r".{1,250}(?:endorse or promote|endorsement or promotion of) products"
PUBLISHED = r",? as published by the free software foundation[,;:]? (?:either )?version "
END = r"(?!\d|\.\d)"
WORDINGS = [
    ("mit", FREE_OF_CHARGE, rf"(?:{SOFTWARE_FILES})?"),
    ("mit-0", FREE_OF_CHARGE, rf"{SOFTWARE_FILES}.{{1,350}}whom the software is furnished to do so\. ?the software is provided"),
    ("ncsa", FREE_OF_CHARGE, rf"{SOFTWARE_FILES}.{{1,20}}to deal with the software"),
    ("bsl-1.0", FREE_OF_CHARGE, r", to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", FREE_OF_CHARGE, r", to any person obtaining a copy of the font software"),
    ("unicode", FREE_OF_CHARGE, r", to any person obtaining a copy of (?:the unicode )?data files"),
    ("json", "the software shall be used for good, not evil", ""),
    ("bsd", REDISTRIBUTION, ""),
    ("bsd-2-clause", "materials provided with the distribution", r"[.;]? ?this software is provided"),
    ("bsd-3-clause", "neither the name", ENDORSE),
    ("bsd-3-clause", "the name of the author may not be used to endorse or promote products", ""),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software", rf".{{1,350}}neither the name{ENDORSE}"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display", ""),
    ("bsd-3-clause-clear", "no express or implied licenses to any party's patent rights are granted by this license", ""),
    ("apache-1.1", "the end-user documentation included with the redistribution, if any, must include the following ack", ""),
    ("apache-2.0", "terms and conditions for use, reproduction, and distribution", ""),
    ("apache-2.0", "you may not use this file except in compliance with the license. you may obtain a copy of the license at",
     r" https?://www\.apache\.org/licenses/license-2\.0"),
    ("isc", "permission to use, copy, modify, and", r"(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use, copy, modify, and",
     r"(?:/or)? distribute this software for any purpose with or without fee is hereby granted\. ?the software is provided"),
    ("hpnd", "permission to use, copy, modify, and", r"(?:/or)? distribute this software and its documentation for any purpose"),
    ("postgresql", "permission to use, copy, modify, and",
     r" distribute this software and its documentation for any purpose, without fee, and without a written agreement"),
    ("zlib", "altered source versions must be plainly marked as such", ""),
    ("gpl-1.0", "general public license", rf"{PUBLISHED}1{END}"),
    ("gpl-2.0", "general public license", rf"{PUBLISHED}2{END}"),
    ("gpl-3.0", "general public license", rf"{PUBLISHED}3{END}"),
    ("gpl-2.0", "version 2 of the gnu general public license", ""),
    ("gpl-3.0", "version 3 of the gnu general public license", ""),
    ("gpl-2.0", "general public license", r" version 2, june 1991"),
    ("gpl-3.0", "general public license", r" version 3, 29 june 2007"),
    ("lgpl-2.0", "library general public license", rf"{PUBLISHED}2{END}"),
    ("lgpl-2.1", "lesser general public license", rf"{PUBLISHED}2(?:\.1)?{END}"),
    ("lgpl-3.0", "lesser general public license", rf"{PUBLISHED}3{END}"),
    ("lgpl-3.0", "this version of the gnu lesser general public license",
     r" incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3.0", "affero general public license", rf"{PUBLISHED}3{END}"),
    ("agpl-3.0", "affero general public license", r" version 3, 19 november 2007"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license, v. 2.0", ""),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1.1", ""),
    ("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license", ""),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied", ""),
    ("artistic-2.0", "this license establishes the terms under which a given free software package may be copied, modified", ""),
    ("psf-2.0", "this license agreement is between the python software foundation", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain", ""),
    ("cc0-1.0", "certain owners wish to permanently relinquish those rights to a work", ""),
    ("wtfpl", "you just do what the f", r"\w{1,9} you want to"),
    ("upl-1.0", "subject to the condition set forth below, permission is hereby granted to any person obtaining a copy", ""),
    ("busl-1.1", "the licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use", ""),
    ("blueoak-1.0.0", "each contributor licenses you to do everything with this software that would otherwise infringe", ""),
    ("elastic-2.0", "you may not provide the software to third parties as a hosted or managed service", ""),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff", ""),
    ("openssl", "this product includes software developed by the openssl project", ""),
]

# Statements that name no license: label, pattern, keywords.
STATEMENTS = [
    ("all-rights-reserved", r"all rights (?:are )?reserved", ["reserved", "all rights"]),
    ("public-domain", r"(?:released|dedicated|placed) (?:in)?to the public domain|(?:is|are) in the public domain", ["public domain"]),
    ("proprietary", r"proprietary and confidential", ["proprietary"]),
    ("proprietary", r"(?:may not|must not) be (?:copied|reproduced|redistributed) without", ["not be ", "without"]),
    ("proprietary", r"confidential and proprietary", ["proprietary"]),
    ("copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)\d\d", ["copyright"]),
    ("copyright", r"\(c\) ?(?:19|20)\d\d", ["(c)"]),
    ("copyright", r"© ?(?:19|20)\d\d", ["©"]),
]

# Rules see a window of this many characters, and as many as MARGIN on either side of it.  No match is longer than MARGIN.
WINDOW, MARGIN = 2000, 1000
# Line breaks with the marks that start a comment's next line, and white space that isn't a single blank.
FOLDED = r"\h*[\n\x0B\f\r\x{85}\x{2028}\x{2029}][\s\h*#/;%>|!-]*|\h{2,}|[\h&&[^ ]]"


class Rule(NamedTuple):
    """``pattern`` is tried only where all ``keywords`` stand, so each of its matches must have them; a smaller ``priority`` wins."""
    label: str
    pattern: str
    keywords: list[str]
    priority: int
    score: float


def signature_rules() -> list[Rule]:
    """Six ways to name each license, in the order of how much they prove, the licenses' own wording, and the other statements."""
    grant = r"(?:licensed|released|distributed|published|available|provided|covered)(?: \w{1,20})? (?:under|by)" \
            r"(?: the)?(?: terms of)?(?: the)? "
    after = r"(?:-only|-or-later|\+)?(?![\w-]|\.\d)"
    rules = []
    for label, names, spdx, address in LICENSES:
        identifier = spdx.replace(".", r"\.")
        rules += [
            Rule(label, rf"spdx-license-identifier: ?{identifier}{after}", ["spdx-license-identifier", spdx], 1, 1.0),
            Rule(label, rf"https?://(?:www\.)?{address.replace('.', r'\.')}", [address], 3, 0.9),
            Rule(label, rf"\blicen[cs]e[\"']? ?[:=] ?[\"']?{identifier}{after}", ["licen", spdx], 4, 0.85),
            Rule(label, rf"\blicen[cs]ed under (?:the )?{identifier}{after}", ["licen", spdx, "ed under "], 2, 0.9),
        ]
        for keyword, name in names.items():
            # Both spellings, as in "MIT licence".
            keyword, name = keyword.replace("license", "licen"), re.sub("license(?!s)", "licen[cs]e", name)
            rules += [Rule(label, rf"{grant}(?:{name}){after}", [keyword], 2, 0.95), Rule(label, rf"\b(?:{name}){after}", [keyword], 5, 0.8)]
    for label, start, rest in WORDINGS:
        rules.append(Rule(label, re.sub(r"([.()])", r"\\\1", start) + rest, [start], 2, 0.95))
    return rules + [Rule(label, pattern, keywords, 6, 0.6) for label, pattern, keywords in STATEMENTS]


def anchors(rules: list[Rule]) -> list[str]:
    """The fewest strings of which every match of a rule has one: the rules' first keywords without those that contain another."""
    first = {rule.keywords[0] for rule in rules}
    return sorted(k for k in first if not any(other in k for other in first - {k}))


# Rules by their first keyword.
RULE_TYPE = "array<struct<keyword: string, rules: array<struct<label: string, pattern: string, keywords: array<string>, " \
            "priority: int, score: double>>>>"


def find_licenses(text: Column, rules: list[Rule] | None = None) -> Column:
    """Detections in a lower-case text whose white space is folded: ``array<struct<line, start, stop, label, priority, score>>``.

    The text is searched in overlapping windows, so that a long one takes
    time in proportion to its length.  Windows without a keyword of any rule
    are skipped, and a rule's pattern is tried only where its keywords stand.
    If one match lies within another, that of the smaller priority stays, of
    equal ones the longer.  ``line`` is the window, and ``start`` and ``stop``
    count its characters.
    """
    rules = signature_rules() if rules is None else rules
    groups: dict[str, list[dict]] = {}
    for rule in rules:
        groups.setdefault(rule.keywords[0], []).append(rule._asdict())
    known = F.from_json(F.lit(json.dumps([{"keyword": k, "rules": some} for k, some in groups.items()])), RULE_TYPE)
    needed = anchors(rules)

    def anchored(line: Column) -> Column:
        found = F.lit(False)
        for anchor in needed:
            found = found | F.contains(line, F.lit(anchor))
        return found

    def spans(line: Column, rule: Column) -> Column:
        # The pieces between matches and the matches themselves add up to the line.
        pieces = F.transform(F.split(line, rule["pattern"]), F.length)
        matches = F.transform(F.regexp_extract_all(line, rule["pattern"], F.lit(0)), F.length)

        def place(size: Column, k: Column) -> Column:
            before = F.aggregate(F.slice(pieces, F.lit(1), k + 1), F.lit(0), lambda a, b: a + b) \
                + F.aggregate(F.slice(matches, F.lit(1), k), F.lit(0), lambda a, b: a + b)
            return F.struct(line.alias("line"), before.alias("start"), (before + size).alias("stop"),
                            rule["label"].alias("label"), rule["priority"].alias("priority"), rule["score"].alias("score"))

        return F.transform(matches, place)

    def beaten(a: Column, b: Column) -> Column:
        nested = ((b["start"] <= a["start"]) & (b["stop"] >= a["stop"])) | ((a["start"] <= b["start"]) & (a["stop"] >= b["stop"]))
        longer = (b["stop"] - b["start"]) > (a["stop"] - a["start"])
        return nested & ((b["priority"] < a["priority"]) | ((b["priority"] == a["priority"]) & longer))

    def of_line(line: Column) -> Column:
        near = F.flatten(F.filter(known, lambda group: F.contains(line, group["keyword"]))["rules"])
        tried = F.filter(near, lambda rule: F.forall(rule["keywords"], lambda keyword: F.contains(line, keyword)))
        return F.flatten(F.transform(tried, lambda rule: spans(line, rule)))

    def settled(found: Column) -> Column:
        return F.filter(found, lambda a: ~F.exists(found, lambda b: beaten(a, b)))

    def of_window(window: Column, k: Column) -> Column:
        # A match belongs to the window that it starts in; the margins only show what surrounds it.
        here = lambda a: ((k == 0) | (a["start"] >= MARGIN)) & (a["start"] < WINDOW + MARGIN)
        return F.when(anchored(window), F.filter(settled(of_line(window)), here)).otherwise(none)

    none = F.from_json(F.lit("[]"), DETECTIONS)
    windows = F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{1,{WINDOW + 2 * MARGIN}}})).{{1,{WINDOW}}}"), F.lit(1))
    return F.when(anchored(text), F.flatten(F.transform(windows, of_window))).otherwise(none)


DETECTIONS = "array<struct<line: string, start: int, stop: int, label: string, priority: int, score: double>>"


def phrase_places(words: Column) -> Column:
    """``array<struct<at, label>>``: where the words of each of :data:`PHRASES` stand, counted from 0."""
    def places(phrase: str, label: str) -> Column:
        first, *others = phrase.split()

        def mark(word: Column, at: Column) -> Column:
            stands = word == first
            for k, other in enumerate(others, 1):
                stands = stands & (F.get(words, at + k) == other)
            return F.when(stands, F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))

        return F.filter(F.transform(words, mark), lambda place: place.isNotNull())

    return F.concat(*(places(phrase, label) for phrase, label in PHRASES.items()))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licenses named in each row of ``doc_id, text``.

    Columns: ``n_words``; ``places`` of :data:`PHRASES` in words from 0;
    ``detections`` of the rules (see :func:`find_licenses`); ``base_labels``
    from the phrases and ``labels`` from both, distinct, sorted and joined by
    commas; ``score``, the best detection's, 0.5 for a phrase alone, 0 for
    none.  A null text counts as empty.  Words are runs of ASCII letters,
    digits and any characters beyond ASCII.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    spaced = F.trim(F.regexp_replace("lower_text", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    n_words = F.when(F.col("spaced") == "", 0) \
        .otherwise(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
    places = F.when(F.contains("spaced", F.lit("license")), phrase_places(F.split("spaced", " "))) \
        .otherwise(F.from_json(F.lit("[]"), "array<struct<at: long, label: string>>"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select("doc_id", text.alias("lower_text")) \
        .select("doc_id", F.regexp_replace("lower_text", FOLDED, " ").alias("folded"), spaced.alias("spaced")) \
        .select("doc_id", n_words.cast("long").alias("n_words"), places.alias("places"),
                find_licenses(F.col("folded"), rules).alias("detections")) \
        .select("*", join(F.col("places.label")).alias("base_labels"),
                join(F.concat("places.label", "detections.label")).alias("labels"),
                F.greatest(F.coalesce(F.array_max("detections.score"), F.lit(0.0)),
                           F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"))
