"""License recognition: known sentences first, then ordered rules over their identifiers.

A text is cut into sentences, each normalised to lower-case words. A sentence that matches a
known one becomes its identifier; the text's identifiers, in order, are matched against
rules, each a sequence of identifiers that may have other known sentences between them.
Everything is a Spark SQL expression over the row's own text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a sentence begins that puts a work under a license by its name, and how it may end.
_OFFERED = r"((this|the|our|all|its) (\w+ ){1,3}(is|are) )?(also |now )?(released|licensed|distributed|published|provided|offered|(made )?available)"
_UNDER = _OFFERED + r" under (the |a |an )?(terms (and conditions )?of the )?"
_DETAILS = r"( see .*| for (more )?details)?"

#: Known license sentences: identifier, and pattern of the whole normalised sentence.
SENTENCES = {
    "mit-name": _UNDER + "mit licen[sc]e" + _DETAILS,
    "isc-name": _UNDER + "isc licen[sc]e" + _DETAILS,
    "bsd-3-name": _UNDER + "(bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)( new| modified| revised)?( licen[sc]e)?" + _DETAILS,
    "bsd-2-name": _UNDER + "(bsd 2 clause|2 clause bsd|simplified bsd)( simplified)?( licen[sc]e)?" + _DETAILS,
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"(the|this) software is provided (by .* )?as is .*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*",
    "apache-2": _UNDER + "apache (software )?(licen[sc]e )?(version |v ?)?2( 0)?( licen[sc]e)?( the licen[sc]e)?" + _DETAILS,
    "apache-comply": r"you may not use this file except in compliance with the license",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": r"(\d )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(\d )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": r"(\d )?neither the name of .* nor the names of its contributors may be used to endorse .*",
    "mpl-1-1": r"(.* )?(under|subject to) the (terms of the )?mozilla public licen[sc]e (version |v ?)?1 1( .*)?",
    "mpl-2": r"(.* )?(under|subject to) the (terms of the )?mozilla public licen[sc]e (version |v ?)?2( 0)?( .*)?",
    "epl-1": r"(.* )?under the (terms of the )?eclipse public licen[sc]e (version |v ?)?1 0( .*)?",
    "epl-2": r"(.* )?under the (terms of the )?eclipse public licen[sc]e (version |v ?)?2( 0)?( .*)?",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license .*",
    "boost-name": r"(.* )?(released|licensed|distributed) under the boost software licen[sc]e( version 1 0)?( .*)?",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely .*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0-waiver": r"to the extent possible under law .* (waived|dedicated) all copyright and related (or|and) neighbou?ring rights to .*",
    "cc0-name": _UNDER + "(cc0|creative commons (cc0|zero))( 1 0)?( universal)?( licen[sc]e| public domain dedication)?" + _DETAILS,
}

#: Versions of the GNU licenses, and how the name of each family begins.
_GNU = {"gpl": ("", ["2", "3"]), "lgpl": ("(lesser |library )", ["2", "2.1", "3"]), "agpl": ("affero ", ["3"])}

#: Conditions that a Creative Commons license may add.
_CC = {"-sa": " share ?alike", "-nc": " non ?commercial", "-nd": " no ?deriv(ative)?s?( works)?"}

_FOUNDATION = "as published by the free software foundation"
_LATER = "( only| or later| or any later version| or at your option any later version)?"

for _short, (_name, _versions) in _GNU.items():
    _license = f"under the (terms (and conditions )?of the )?gnu {_name}general public licen[sc]e"
    # The notice may name the version itself, or leave it to the next sentence.
    SENTENCES[f"{_short}-redistribute"] = f"(.* )?redistribute it and or modify it {_license} {_FOUNDATION}( either)?"
    for _version in _versions:
        _number = _version.replace(".", " ") + "( 0)?"
        SENTENCES[f"{_short}-{_version}"] = (
            f"({_OFFERED}|(.* )?redistribute it and or modify it) {_license}"
            f"( {_FOUNDATION})? (version |v ?){_number}{_LATER}( {_FOUNDATION})?{_DETAILS}"
        )
for _version in ("2", "2.1", "3"):
    SENTENCES[f"version-{_version}"] = f"version {_version.replace('.', ' ')}( 0)? of the licen[sc]e{_LATER}( .*)?"
for _more in ("", "-sa", "-nc", "-nd", "-nc-sa", "-nc-nd"):
    _words = "".join(_CC[f"-{_part}"] for _part in _more.split("-")[1:])
    SENTENCES[f"cc-by{_more}"] = (
        rf"{_UNDER}(cc by{_more.replace('-', ' ')}|creative commons attribution{_words})( \d \d)?( international)?( public)?( licen[sc]e)?( \d \d)?( international)?{_DETAILS}"
    )

#: License rules: name, and the identifiers that must follow one another; those in one string
#: with no other known sentence between them. A version counts for the license named just before.
RULES = {
    "MIT": [["mit-name"], ["mit-grant", "mit-notice", "as-is"]],
    "ISC": [["isc-name"], ["isc-grant", "as-is"]],
    "Apache-2.0": [["apache-2"]],
    "GPL-2.0": [["gpl-2"], ["gpl-redistribute version-2"]],
    "GPL-3.0": [["gpl-3"], ["gpl-redistribute version-3"]],
    "LGPL-2.0": [["lgpl-2"], ["lgpl-redistribute version-2"]],
    "LGPL-2.1": [["lgpl-2.1"], ["lgpl-redistribute version-2.1"]],
    "LGPL-3.0": [["lgpl-3"], ["lgpl-redistribute version-3"]],
    "AGPL-3.0": [["agpl-3"], ["agpl-redistribute version-3"]],
    "MPL-1.1": [["mpl-1-1"]],
    "MPL-2.0": [["mpl-2"]],
    "EPL-1.0": [["epl-1"]],
    "EPL-2.0": [["epl-2"]],
    "BSL-1.0": [["boost-name"], ["boost-grant"]],
    "Zlib": [["zlib-grant"]],
    "Unlicense": [["unlicense"]],
    "CC0-1.0": [["cc0-name"], ["cc0-waiver"]],
    "BSD-3-Clause": [["bsd-3-name"], ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]],
    "BSD-2-Clause": [["bsd-2-name"], ["bsd-grant", "bsd-source", "bsd-binary"]],
    "CC-BY": [["cc-by"]],
    "CC-BY-SA": [["cc-by-sa"]],
    "CC-BY-NC": [["cc-by-nc"]],
    "CC-BY-ND": [["cc-by-nd"]],
    "CC-BY-NC-SA": [["cc-by-nc-sa"]],
    "CC-BY-NC-ND": [["cc-by-nc-nd"]],
}

# A file may name its license by the identifier that rules are named after.
for _name, _rules in RULES.items():
    _words = re.sub(r"\W+", " ", _name.lower())
    SENTENCES[f"spdx-{_name}"] = rf"(.* )?spdx license identifier {_words}( \d \d)?( only| or later)?( (or|and|with) .*)?"
    _rules.append([f"spdx-{_name}"])

#: A longer rule that rules out a shorter one.
STRONGER = {"BSD-2-Clause": "BSD-3-Clause"}

#: Every known sentence holds one of these, so other sentences need no look-up.
_HINT = r"licen[sc]e|permission|permitted|redistribut|software|endorse|neighbou?ring\s+rights|cc0|creative\s+commons|cc[ -]by|\bbsd\b"

#: A line that ends in one of these words goes on in the next, whatever that begins with.
_GOES_ON = "the|a|of|under|by|version|gnu|general|lesser|library|affero|public|free|mozilla|eclipse|creative|commons|apache|mit"

#: Where sentences end: at a mark and a blank (but not in "v. 2.0" or after "-Identifier:"), a blank line, a line end
#: before a capital or digit or after an identifier, and before the version that a GNU notice names last.
_ENDS = (
    r"(?<=[.!?;:])(?<!\b[vV]\.)(?<!(?i:-Identifier):)\s+|\n\s*\n"
    rf"|(?<!\b(?i:{_GOES_ON})\r?)\n(?=[\p{{Lu}}\d])(?!Foundation\b|License\b|Version\b)"
    r"|\n(?<=(?i:-identifier:)[^\n]{1,80}\n)"
    r"|\s(?=(?i:version\W+\d[\d.]*\W+of\W+the\W+licen[sc]e))"
)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known license sentences of a text, in order."""
    lines = F.split(text, _ENDS)
    hinted = F.filter(lines, lambda s: s.rlike("(?i)" + _HINT))
    normal = F.transform(hinted, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))

    def identify(sentence: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES.items()):
            found = F.when(sentence.rlike(f"^(?:{pattern})$"), name).otherwise(found)
        return found

    return F.filter(F.transform(normal, identify), lambda i: i.isNotNull())


def match_licenses(ids: Column) -> Column:
    """Names of the licenses whose rules the sequence of identifiers meets."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))

    def met(name: str) -> Column:
        sequences = ("".join(f".* {i}(?= )" for i in rule) for rule in RULES[name])
        return line.rlike("^(?:" + "|".join(sequences) + ")")

    names = []
    for name in RULES:
        holds = met(name) & ~met(STRONGER[name]) if name in STRONGER else met(name)
        names.append(F.when(holds, F.lit(name)))
    return F.filter(F.array(*names), lambda n: n.isNotNull())


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, licenses (names, in the order of RULES), sentence_ids (in text
    order) and licensed (whether any license was found).

    A null or empty text has neither. Repeated rows each keep their row; other columns of
    ``docs`` are ignored.
    """
    hinted = F.when(F.col("text").rlike("(?i)" + _HINT), F.col("text")).otherwise("")
    return (
        docs.select("doc_id", sentence_ids(hinted).alias("sentence_ids"))
        .select("doc_id", match_licenses(F.col("sentence_ids")).alias("licenses"), "sentence_ids")
        .withColumn("licensed", F.size("licenses") > 0)
    )
