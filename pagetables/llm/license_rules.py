"""Signature rules for licences: their names, short names, tags and addresses, and the telling sentences of their notices."""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Label, how the licence is named in running text, and its page (empty: none), as patterns. Order within a family: the more specific first.
LICENSES = [
    ("agpl-3.0", r"(?:gnu )?affero general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/agpl-3\.0"),
    ("agpl", r"(?:gnu )?affero general public licen[sc]e", r"gnu\.org/licenses/agpl"),
    ("lgpl-2.1", r"gnu lesser general public licen[sc]e,? (?:version |v)?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", r"gnu lesser general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lgpl-2.0", r"gnu library general public licen[sc]e", r"gnu\.org/licenses/old-licenses/lgpl-2\.0"),
    ("gpl-1.0", r"gnu general public licen[sc]e,? (?:version |v)?1(?:\.0)?", r"gnu\.org/licenses/old-licenses/gpl-1\.0"),
    ("gpl-2.0", r"gnu general public licen[sc]e,? (?:version |v)?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", r"gnu general public licen[sc]e,? (?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/gpl-3\.0"),
    ("gfdl-1.3", r"gnu free documentation licen[sc]e,? (?:version |v)?1\.3", r"gnu\.org/licenses/fdl-1\.3"),
    ("gfdl", r"gnu free documentation licen[sc]e", r"gnu\.org/licenses/fdl"),
    ("apache-1.1", r"apache (?:software )?licen[sc]e,? (?:version |v)?1\.1", r"apache\.org/licenses/LICENSE-1\.1"),
    ("apache-2.0", r"apache (?:software )?licen[sc]e,? (?:version |v)?2(?:\.0)?", r"apache\.org/licenses/LICENSE-2\.0"),
    ("mit-0", r"mit no attribution licen[sc]e", r"opensource\.org/licenses?/mit-0"),
    ("mit", r"(?:the )?mit licen[sc]e", r"opensource\.org/licenses?/mit\b(?!-)"),
    ("x11", r"x11 licen[sc]e", r"spdx\.org/licenses/x11"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2-clause|two-clause) bsd licen[sc]e|bsd (?:2-clause|two-clause) licen[sc]e", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", r"(?:new|revised|modified|3-clause|three-clause) bsd licen[sc]e|bsd (?:3-clause|three-clause) licen[sc]e", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", r"(?:original|4-clause|four-clause) bsd licen[sc]e|bsd (?:4-clause|four-clause) licen[sc]e", r"spdx\.org/licenses/bsd-4-clause"),
    ("0bsd", r"(?:zero-clause bsd|bsd zero clause) licen[sc]e", r"opensource\.org/licenses?/0bsd"),
    ("bsd", r"bsd(?:-style)? licen[sc]e", r"opensource\.org/licenses?/bsd-license"),
    ("isc", r"isc licen[sc]e", r"opensource\.org/licenses?/isc"),
    ("zlib", r"zlib(?:/libpng)? licen[sc]e", r"opensource\.org/licenses?/zlib"),
    ("mpl-1.1", r"mozilla public licen[sc]e,? (?:version |v)?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2.0", r"mozilla public licen[sc]e,? (?:version |v)?2(?:\.0)?", r"mozilla\.org/mpl/2\.0"),
    ("epl-1.0", r"eclipse public licen[sc]e,? (?:version |v)?1(?:\.0)?", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", r"eclipse public licen[sc]e,? (?:version |v)?2(?:\.0)?", r"eclipse\.org/legal/epl-2\.0"),
    ("cddl-1.0", r"common development and distribution licen[sc]e", r"opensource\.org/licenses?/cddl-1\.0"),
    ("cpl-1.0", r"common public licen[sc]e", r"opensource\.org/licenses?/cpl1?\.?0?"),
    ("eupl-1.1", r"european union public licen[sc]e,? (?:version |v)?1\.1", r"joinup\.ec\.europa\.eu/\S*eupl-?v?1\.1"),
    ("eupl-1.2", r"european union public licen[sc]e,? (?:version |v)?1\.2", r"joinup\.ec\.europa\.eu/\S*eupl-?v?1\.2"),
    ("artistic-1.0", r"artistic licen[sc]e,? (?:version |v)?1(?:\.0)?", r"opensource\.org/licenses?/artistic-1\.0"),
    ("artistic-2.0", r"artistic licen[sc]e,? (?:version |v)?2(?:\.0)?", r"opensource\.org/licenses?/artistic-2\.0"),
    ("bsl-1.0", r"boost software licen[sc]e", r"boost\.org/license_1_0"),
    ("busl-1.1", r"business source licen[sc]e", r"mariadb\.com/bsl11"),
    ("sspl-1.0", r"server side public licen[sc]e", r"mongodb\.com/licensing/server-side-public-license"),
    ("elastic-2.0", r"elastic licen[sc]e(?: 2\.0)?", r"elastic\.co/licensing/elastic-license"),
    ("python-2.0", r"python software foundation licen[sc]e", r"docs\.python\.org/\S*license"),
    ("php-3.01", r"php licen[sc]e", r"php\.net/license"),
    ("ruby", r"ruby licen[sc]e", r"ruby-lang\.org/\S*license"),
    ("openssl", r"openssl licen[sc]e", r"openssl\.org/source/license"),
    ("postgresql", r"postgresql licen[sc]e", r"postgresql\.org/about/licen[sc]e"),
    ("ofl-1.1", r"(?:sil )?open font licen[sc]e", r"scripts\.sil\.org/ofl"),
    ("odbl-1.0", r"open database licen[sc]e", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by-1.0", r"open data commons attribution licen[sc]e", r"opendatacommons\.org/licenses/by"),
    ("pddl-1.0", r"public domain dedication and licen[sc]e", r"opendatacommons\.org/licenses/pddl"),
    ("wtfpl", r"do what the f\S+ you want to public licen[sc]e", r"wtfpl\.net"),
    ("unlicense", r"(?:the )?unlicense", r"unlicense\.org"),
    ("beerware", r"beer-?ware licen[sc]e", ""),
    ("ms-pl", r"microsoft public licen[sc]e", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", r"opensource\.org/licenses?/ms-rl"),
    ("osl-3.0", r"open software licen[sc]e", r"opensource\.org/licenses?/osl-3\.0"),
    ("afl-3.0", r"academic free licen[sc]e", r"opensource\.org/licenses?/afl-3\.0"),
    ("ecl-2.0", r"educational community licen[sc]e", r"opensource\.org/licenses?/ecl-2\.0"),
    ("ncsa", r"university of illinois/ncsa open source licen[sc]e", r"opensource\.org/licenses?/ncsa"),
    ("upl-1.0", r"universal permissive licen[sc]e", r"opensource\.org/licenses?/upl"),
    ("mulanpsl-2.0", r"mulan permissive software licen[sc]e", r"license\.coscl\.org\.cn/mulanpsl2"),
    ("openrail-m", r"openrail(?:-m|\+\+)? licen[sc]e", r"huggingface\.co/\S*openrail"),
    ("ogl-uk-3.0", r"open government licen[sc]e", r"nationalarchives\.gov\.uk/doc/open-government-licence"),
    ("cc0-1.0", r"cc0(?: 1\.0)?(?: universal)?", r"creativecommons\.org/publicdomain/zero"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", r"creativecommons\.org/publicdomain/mark"),
    ("all-rights-reserved", r"all rights reserved", ""),
]

#: The Creative Commons licences: short name and how it is spelled out; each in all versions.
CREATIVE_COMMONS = [
    ("by", "attribution"),
    ("by-sa", "attribution(?: |-)share-?alike"),
    ("by-nd", "attribution(?: |-)no-?deriv(?:ative)?s"),
    ("by-nc", "attribution(?: |-)non-?commercial"),
    ("by-nc-sa", "attribution(?: |-)non-?commercial(?: |-)share-?alike"),
    ("by-nc-nd", "attribution(?: |-)non-?commercial(?: |-)no-?deriv(?:ative)?s"),
]
VERSIONS = ("2.0", "2.5", "3.0", "4.0")

#: Short names in running text: label, a word that each contains, and pattern; ~ stands for what may part name and version. Order: the more specific first.
SHORT_NAMES = [
    ("agpl-3.0", "agpl", r"agpl~3(?:\.0)?"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl-2.0", "lgpl", r"lgpl~2(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl~2\.1"),
    ("lgpl-3.0", "lgpl", r"lgpl~3(?:\.0)?"),
    ("lgpl", "lgpl", r"lgpl"),
    ("lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("gpl-1.0", "gpl", r"gpl~1(?:\.0)?"),
    ("gpl-2.0", "gpl", r"gpl~2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"gpl~3(?:\.0)?"),
    ("gpl", "gpl", r"gpl"),
    ("gfdl-1.3", "gfdl", r"gfdl~1\.3"),
    ("gfdl", "gfdl", r"gfdl"),
    ("apache-1.1", "apache", r"apache~1\.1"),
    ("apache-2.0", "apache", r"apache~2(?:\.0)?"),
    ("mit-0", "mit-0", r"mit-0"),
    ("mit", "licen", r"mit(?: |-)licen[sc]ed"),
    ("mit", "licen", r"licen[sc]ed?(?: under|:|=)(?: the)? mit"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("bsd-2-clause", "bsd", r"bsd(?: |-)(?:2|two)(?: |-)clause|(?:2|two)(?: |-)clause bsd|simplified bsd"),
    ("bsd-3-clause", "bsd", r"bsd(?: |-)(?:3|three)(?: |-)clause|(?:3|three)(?: |-)clause bsd|(?:new|revised|modified) bsd"),
    ("bsd-4-clause", "bsd", r"bsd(?: |-)(?:4|four)(?: |-)clause|(?:4|four)(?: |-)clause bsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"bsd(?: |-)licen[sc]ed"),
    ("isc", "licen", r"isc(?: |-)licen[sc]ed"),
    ("isc", "licen", r"licen[sc]ed?(?: under|:|=)(?: the)? isc"),
    ("mpl-1.1", "mpl", r"mpl~1\.1"),
    ("mpl-2.0", "mpl", r"mpl~2(?:\.0)?"),
    ("epl-1.0", "epl", r"epl~1(?:\.0)?"),
    ("epl-2.0", "epl", r"epl~2(?:\.0)?"),
    ("cddl-1.0", "cddl", r"cddl(?:~1\.0)?"),
    ("eupl-1.1", "eupl", r"eupl~1\.1"),
    ("eupl-1.2", "eupl", r"eupl~1\.2"),
    ("bsl-1.0", "bsl", r"bsl~1\.0"),
    ("busl-1.1", "busl", r"busl~1\.1"),
    ("sspl-1.0", "sspl", r"sspl(?:~1(?:\.0)?)?"),
    ("ofl-1.1", "ofl", r"ofl~1\.1"),
    ("odbl-1.0", "odbl", r"odbl(?:~1\.0)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-2.0", "artistic", r"artistic-2\.0"),
]
VERSION_GAP = r"(?:,?\s+|-)?(?:version\s+|v\.?)?"

#: Telling parts of the notices, each within a sentence: label, a word that each contains, and pattern. Order: the more specific first.
NOTICES = [
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 3"),
    ("agpl-3.0", "affero", r"version 3 of the gnu affero general public licen[sc]e"),
    ("lgpl-2.0", "library", r"gnu library general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 2"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 2\.1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 3"),
    ("lgpl-2.1", "lesser", r"version 2\.1 of the gnu lesser general public licen[sc]e"),
    ("lgpl-3.0", "lesser", r"version 3 of the gnu lesser general public licen[sc]e"),
    ("gpl-1.0", "gnu", r"gnu general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 1"),
    ("gpl-2.0", "gnu", r"gnu general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 2"),
    ("gpl-3.0", "gnu", r"gnu general public licen[sc]e,? as published by the free software foundation[,;:]?(?: either)? version 3"),
    ("gpl-2.0", "gnu", r"version 2 of the gnu general public licen[sc]e"),
    ("gpl-3.0", "gnu", r"version 3 of the gnu general public licen[sc]e"),
    # These begin like MIT's and end otherwise.
    ("bsl-1.0", "permission", r"permission is hereby granted, free of charge, to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software"),
    ("unicode", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of (?:the unicode|data) (?:data )?files"),
    ("upl-1.0", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software, associated documentation and/or data"),
    ("mit", "permission", r"permission is hereby granted, free of charge"),
    ("mit", "permission", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", "consortium", r"the name of the x consortium shall not be used in advertising"),
    ("0bsd", "permission", r"permission to use, copy, modify,? and/or distribute this software for any purpose with or without fee is hereby granted\."),
    ("isc", "permission", r"permission to use, copy, modify,? (?:and/or|and) distribute this software for any purpose with or without fee is hereby granted,? provided"),
    ("postgresql", "permission", r"permission to use, copy, modify,? and distribute this software and its documentation for any purpose, without fee, and without a written agreement"),
    ("hpnd", "permission", r"permission to use, copy, modify,? (?:and distribute|distribute,? and sell) this software and its documentation for any purpose (?:and|with or) without fee"),
    ("ncsa", "endorse", r"neither the names of [\s\S]{1,200}? nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", "endorse", r"neither the name of [\s\S]{1,200}? nor the names of (?:its|their|any) contributors may be used to endorse or promote products"),
    ("bsd-3-clause", "endorse", r"the names? of the (?:author|copyright holder)s? may not be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-2-clause", "interpreted", r"the views and conclusions contained in the software and documentation are those of the authors and should not be interpreted as representing official policies"),
    ("bsd", "redistribution", r"redistributions? and use in source and binary forms"),
    ("bsd", "redistribution", r"redistributions? of source code must retain the above copyright notice"),
    ("bsd", "redistribution", r"redistributions? in binary form must reproduce the above copyright notice"),
    ("apache-1.1", "endorse", r"apache software foundation\W{0,3} must not be used to endorse or promote products"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "plainly", r"altered source versions must be plainly marked as such"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public licen[sc]e version 1\.1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("wtfpl", "just", r"you just do what the f\S+ you want to"),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("python-2.0", "psf", r"psf (?:hereby grants|is making|shall not)"),
    ("fsf-unlimited", "unlimited", r"the free software foundation gives unlimited permission to copy and/or distribute it"),
    ("fsf-all-permissive", "permitted", r"copying and distribution of this file, with or without modification, are permitted in any medium without royalty"),
    ("public-domain", "disclaim", r"the authors? disclaims? copyright to this source code"),
    ("all-rights-reserved", "reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
]
#: Between the words of a notice: white space, and marks of comment lines.
NOTICE_GAP = r"\s+(?:(?:[*#;%]+|//+|--)\s+)*"

#: Words that are common elsewhere, with what follows them in notices.
COMMON = {"permission": "permission (?:is|to|notice)", "just": "just do what"}
TELLING = {keyword for _, keyword, _ in SHORT_NAMES} | {keyword for _, keyword, pattern in NOTICES if "licen[sc]e" not in pattern}
#: One of these stands in every sentence that a rule can match. Patterns; a space stands for what may part words.
ANCHORS = (
    "licen",
    "http",
    r"\b(?:public domain|rights reserved|cc0|cc by|cc-by|creative commons|spdx|www\.|" + "|".join(COMMON.get(word, word) for word in sorted(TELLING - {"licen"})) + ")",
)


@dataclass(frozen=True)
class Rule:
    """keyword stands in all that the pattern matches, in lower case. priority settles equal or nested detections: the higher one stays. weight: how sure a detection is, to 1."""

    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float


def _keyword(name: str) -> str:
    """The longest word that a pattern demands, whatever its options."""
    while name != (name := re.sub(r"\(\?:[^()]*\)\??", " ", name)):
        pass
    return max(re.findall(r"(?<!\\)\b[a-z0-9]+", name.split("|")[0].replace("licen[sc]e", "licen")), key=len)


def _family(label: str, order: int, names: list[str], page: str) -> list[Rule]:
    """Rules of one licence; names: the ways to name it."""
    found, tag = [], label.replace(".", r"\.")
    for name in names:
        found.append(Rule(label, _keyword(name), rf"\b(?:{name})(?![\w-])", 1000 + order, 0.7))
        found.append(Rule(label, _keyword(name), rf"\b(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?(?:{name})(?![\w-])", 2000 + order, 0.9))
    if page:
        host = page.split("/")[0].replace("\\", "")
        found.append(Rule(label, host, rf"https?://(?:www\.)?{page}", 3000 + order, 0.95))
        found.append(Rule(label, host, rf"(?<!/)\bwww\.{page}", 3000 + order, 0.95))
    found.append(Rule(label, "spdx", rf"\bspdx-license-identifier:\s*{tag}(?:-only|-or-later)?(?![\w.-])", 4000 + order, 1.0))
    return found


def rules() -> list[Rule]:
    """All rules. Patterns ignore the case of A-Z; a space in them stands for any white space."""
    found = []
    for i, (label, name, page) in enumerate(reversed(LICENSES)):
        found += _family(label, i, [name], page)
    for i, (terms, spoken) in enumerate(CREATIVE_COMMONS):
        for version in VERSIONS:
            number = version.replace(".", r"\.")
            names = [rf"{name}(?: licen[sc]e)?,?(?: |-)(?:version |v)?{number}" for name in (f"cc(?: |-){terms}", f"creative commons {spoken}")]
            found += _family(f"cc-{terms}-{version}", len(LICENSES) + i, names, rf"creativecommons\.org/licenses/{terms}/{number}")
    for i, (label, keyword, pattern) in enumerate(reversed(SHORT_NAMES)):
        name = pattern.replace("~", VERSION_GAP)
        found.append(Rule(label, keyword, rf"\b(?:{name})(?:\+|-only|-or-later|-licen[sc]ed)?(?![\w-]|\.\d)", i, 0.6))
    for i, (label, keyword, pattern) in enumerate(reversed(NOTICES)):
        found.append(Rule(label, keyword, rf"\b(?:{pattern})".replace(" ", NOTICE_GAP), 5000 + i, 0.95))
    return [Rule(x.label, x.keyword, x.pattern.replace(" ", r"\s+"), x.priority, x.weight) for x in found]
