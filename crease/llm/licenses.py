"""Licence notices in texts, by ordered signature rules.

A signature is wording of a licence's own text or notice, or one of a few ways to state a
licence by its name.  Each has a label, a keyword, a pattern and a priority, and its pattern
runs, over the whole text, only where the text holds the keyword.  A detection that lies
inside another of higher priority, or of the same priority but longer, is dropped: "GNU
Lesser General Public License" is not also the General Public License.  Of detections at the
same place with the same priority the first label stays.

Everything is built-in DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.llm.spans import bind, find_all, find_where, scan

# Words are runs of letters, digits and non-ASCII characters; a gap is what lies between.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"

#: Phrases whose every place is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword, and how the licence is named in prose (a pattern).
NAMES = [
    ("mit", "mit", r"(?:the )?(?:mit|expat|x11)(?: style| public)?"),
    ("mit-0", "mit", r"mit no attribution"),
    ("apache", "apache", r"apache(?: software)?"),
    ("gpl", "general public", r"(?:the )?(?:gnu )?general public"),
    ("gpl", "gpl", r"(?:the )?(?:gnu )?gpl ?v?[123]?"),
    ("lgpl", "general public", r"(?:the )?(?:gnu )?(?:lesser|library) general public"),
    ("lgpl", "lgpl", r"(?:the )?(?:gnu )?lgpl ?v?[23]?"),
    ("agpl", "general public", r"(?:the )?(?:gnu )?affero general public"),
    ("agpl", "agpl", r"(?:the )?(?:gnu )?agpl ?v?3?"),
    ("gfdl", "documentation", r"(?:the )?(?:gnu )?free documentation"),
    ("bsd", "bsd", r"(?:the )?(?:(?:new|revised|simplified|modified|[0234] clause) )?bsd"
                   r"(?: [0234] clause)?"),
    ("mpl", "mozilla", r"(?:the )?mozilla public"),
    ("epl", "eclipse", r"(?:the )?eclipse public"),
    ("edl", "eclipse", r"(?:the )?eclipse distribution"),
    ("eupl", "european union", r"(?:the )?european union public"),
    ("cddl", "common development", r"(?:the )?common development and distribution"),
    ("cpl", "common public", r"(?:the )?common public"),
    ("isc", "isc", r"(?:the )?isc"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)?"),
    ("boost", "boost", r"(?:the )?boost software"),
    ("artistic", "artistic", r"(?:the )?(?:perl )?artistic"),
    ("python", "python", r"(?:the )?python software foundation"),
    ("php", "php", r"(?:the )?php"),
    ("ruby", "ruby", r"(?:the )?ruby"),
    ("openssl", "openssl", r"(?:the )?openssl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl"),
    ("ofl", "open font", r"(?:the )?(?:sil )?open font"),
    ("odbl", "open database", r"(?:the )?open (?:data commons )?(?:open )?database"),
    ("postgresql", "postgresql", r"(?:the )?postgresql"),
    ("ms-pl", "microsoft", r"(?:the )?microsoft public"),
    ("ms-rl", "microsoft", r"(?:the )?microsoft reciprocal"),
    ("upl", "universal permissive", r"(?:the )?universal permissive"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa", "creative commons",
     r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by", "cc by", r"cc by"), ("cc-by-sa", "cc by", r"cc by sa"),
    ("cc-by-nc", "cc by", r"cc by nc"), ("cc-by-nd", "cc by", r"cc by nd"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa"), ("cc-by-nc-nd", "cc by", r"cc by nc nd"),
    ("cc0", "cc0", r"cc0"),
]

#: Ways to state a licence by its name: what a text must hold, pattern, priority and score.
FORMS = [
    ("spdx", r"spdx license identifier {name}", 5, 1.0),
    ("under", r"(?:licensed|released|distributed|available|published|provided|redistributed) under"
     r"(?: the)?(?: terms of)?(?: the)? {name}(?: international)?(?: public)?(?: licen[cs]e)?", 4, 0.95),
    ("licen", r"licen[cs]ed? (?:is )?{name}", 3, 0.8),
    ("licen", r"{name} licen[cs]e version [0-9]+(?: [0-9]+)?", 3, 0.9),
    ("licen", r"{name} (?:public )?licen[cs]e", 2, 0.85),
]

#: Wording of licence texts and their notices: label, keyword, pattern.
WORDINGS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this"
                      r" software and associated documentation files"),
    ("mit", "substantial", r"the above copyright notice and this permission notice shall be included in all"
                           r" copies or substantial portions of the software"),
    ("boost", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining"
                        r" a copy of the software and accompanying documentation"),
    ("upl", "hereby", r"subject to the condition set forth below permission is hereby granted to any person"
                      r" obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with"
                      r" or without fee is hereby granted"),
    ("postgresql", "hereby", r"permission to use copy modify and distribute this software and its documentation"
                             r" for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"
                              r" are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice this list"
                               r" of conditions and the following disclaimer"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "contributors", r"nor the names of its contributors may be used to endorse or promote products"),
    ("bsd", "berkeley", r"this product includes software developed by the university of california berkeley"),
    ("apache", "applicable", r"unless required by applicable law or agreed to in writing software distributed"
                             r" under the license is distributed on an as is basis"),
    ("apache", "apache", r"you may not use this file except in compliance with the license you may obtain a copy"
                         r" of the license at https? www apache org"),
    ("apache", "apache", r"apache org licenses license 2 0"),
    ("apache", "apache", r"this product includes software developed (?:by|at) the apache (?:software foundation|group)"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public"
                            r" license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu"
                             r" (?:lesser|library) general public license"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general"
                             r" public license"),
    ("gpl", "received", r"you should have received a copy of the gnu general public license"),
    ("lgpl", "received", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("agpl", "received", r"you should have received a copy of the gnu affero general public license"),
    ("gpl", "copyleft", r"the gnu general public license is a free copyleft license"),
    ("agpl", "copyleft", r"the gnu affero general public license is a free copyleft license"),
    ("gfdl", "invariant", r"with no invariant sections"),
    ("gfdl", "verbatim", r"permission is granted to copy distribute and or modify this document under the terms of"
                         r" the gnu free documentation license"),
    ("mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "mozilla", r"the contents of this file are subject to the mozilla public license"),
    ("epl", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public license"),
    ("cddl", "subject", r"subject to the terms of the common development and distribution license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "misrepresented", r"altered source versions must be plainly marked as such and must not be"
                               r" misrepresented as being the original software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to(?: public license)?"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("ofl", "font", r"this font software is licensed under the sil open font license"),
    ("ofl", "font", r"the goals of the open font license ofl are to stimulate worldwide development"),
    ("artistic", "package", r"the intent of this document is to state the conditions under which a package may be"
                            r" copied"),
    ("python", "python", r"this license agreement is between the python software foundation"),
    ("php", "php", r"this product includes php software freely available from"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ncsa", "illinois", r"university of illinois ncsa open source license"),
    ("lppl", "latex", r"under the conditions of the latex project public license"),
    ("zpl", "zope", r"zope public license"),
    ("w3c", "w3c", r"w3c software(?: and document)? notice and license"),
    ("afl", "academic", r"academic free license"),
    ("sspl", "server", r"server side public license"),
    ("busl", "business", r"business source license"),
    ("elastic", "elastic", r"elastic license(?: 2 0)?"),
    ("vim", "charityware", r"vim is charityware"),
    ("cc0", "publicdomain", r"creativecommons org publicdomain zero"),
    ("cc0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
]
_OWN_WORDS = (4, 1.0)  # priority and score of a licence's own wording
_TOP = 5


def _pattern(phrase: str) -> str:
    """The phrase between word ends, in any case, with any gaps between its words."""
    return (rf"(?i)(?<!{_WORD})(?:" + re.sub(r" (?!\?)", lambda _: _GAP + "{1,8}", phrase)
            .replace(" ?", _GAP + "{0,8}") + rf")(?!{_WORD})")


def rules() -> dict[str, list[tuple[str, str, str, int, float]]]:
    """(label, keyword, pattern, priority, score) of every signature, by what a text must hold
    besides the keyword: nothing for licences' own wording, else the word of the form."""
    found = {"": [(label, keyword, _pattern(phrase), *_OWN_WORDS) for label, keyword, phrase in WORDINGS]}
    for word, form, priority, score in FORMS:
        found.setdefault(word, []).extend(
            (label, keyword.split()[0], _pattern(form.replace("{name}", f"(?:{name})")), priority, score)
            for label, keyword, name in NAMES)
    return found


def words_before(text: Column, end: Column) -> Column:
    """Number of words in the first ``end`` characters."""
    return F.regexp_count(F.substr(text, F.lit(1), end), F.lit(_WORD + "++")).cast("long")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD + "++")).cast("long")


def phrase_places(text: Column) -> Column:
    """Every place of each phrase, as an array of (start, label)."""
    found = []
    for phrase, label in PHRASES.items():
        pattern = (rf"(?i)(?<!{_WORD})" + phrase.replace(" ", _GAP + "++") + rf"(?!{_WORD})")
        found.append(_labelled(find_where(F.contains(F.lower(text), F.lit("license")), text, pattern), label))
    return F.concat(*found)


def _labelled(spans: Column, label: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(label).alias("label")))


def detections(text: Column) -> Column:
    """Surviving detections, as an array of (start, end, label, priority, score)."""
    def hits(lower: Column) -> Column:
        return F.concat(*[
            F.when(F.contains(lower, F.lit(word)), _hits(table, text, lower)).otherwise(
                F.array().cast(f"array<{_HIT}>")) for word, table in rules().items()])

    return _uncovered(bind(F.lower(text), hits))


_HIT = "struct<start:int,end:int,label:string,priority:int,score:double>"


def _hits(table: list[tuple], text: Column, lower: Column) -> Column:
    """What the rules find whose keyword the text holds; each keyword is looked up once."""
    keywords: dict[str, list[tuple]] = {}
    for label, keyword, *rule in table:
        keywords.setdefault(keyword, []).append((label, *rule))
    fields = ("label", "pattern", "priority", "score")
    groups = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(fields, rule)]) for rule in own]).alias("rules"))
        for keyword, own in keywords.items()])
    run = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(lower, g["keyword"])), lambda g: g["rules"]))
    return F.flatten(F.transform(run, lambda r: F.transform(find_all(text, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"),
        r["priority"].alias("priority"), r["score"].alias("score")))))


def _uncovered(hits: Column) -> Column:
    """The hits that lie in no other of higher priority, or of the same but longer.

    In order of start, longest and most important first, whatever covers a hit comes before
    it.  So the farthest end seen so far for each priority decides.
    """
    order = F.array_sort(F.transform(hits, lambda h: F.struct(
        h["start"].alias("start"), (-h["end"]).alias("end"), (-h["priority"]).alias("priority"),
        h["label"].alias("label"), h["score"].alias("score"))))

    def judge(ends: Column, hit: Column) -> tuple[Column, Column]:
        end, priority = -hit["end"], -hit["priority"]
        covered = F.array_max(F.slice(ends, priority, F.lit(_TOP))) >= end
        after = F.transform(ends, lambda e, k: F.when(k + 1 == priority, F.greatest(e, end)).otherwise(e))
        return after, F.when(~covered, F.struct(
            hit["start"].alias("start"), end.alias("end"), hit["label"].alias("label"),
            priority.alias("priority"), hit["score"].alias("score")))

    return F.filter(scan(order, F.array(*[F.lit(-1)] * _TOP), _HIT, judge), lambda h: h.isNotNull())
