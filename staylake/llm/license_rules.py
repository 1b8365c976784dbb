"""License detection rules, grouped into tiers from highest to lowest confidence.

Patterns match whole words in normalized text: lowercased, stripped of punctuation and joined by
single spaces. "GPL-2.0+" becomes "gpl 2 0", and comment markers and line breaks are ignored. A rule
is only evaluated on texts that contain all of its keywords; "a|b" is satisfied by either word.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. Its priority, out of 100, is also the confidence in its label."""

    label: str
    keywords: str
    pattern: str
    priority: int


def _build_rule_tier(priority: int, *rules: tuple[str, str, str]) -> tuple[Rule, ...]:
    return tuple(Rule(*rule, priority) for rule in rules)


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
FSF = "(?:as published by the free software foundation )?(?:either )?"
GPL = f"(?:gnu )?general public {LICENSE} (?:gpl )?{FSF}{VERSION}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE} (?:lgpl )?{FSF}{VERSION}"
AGPL = f"(?:gnu )?affero general public {LICENSE} (?:agpl )?{FSF}{VERSION}"
GFDL = f"(?:gnu )?free documentation {LICENSE} {VERSION}"
CDDL = f"common development and distribution {LICENSE}"
CC = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
SPDX = "spdx license identifier"

# Machine-readable SPDX tags.
SPDX_TAG_RULES = _build_rule_tier(
    99,
    ("0bsd", "spdx 0bsd", f"{SPDX} 0bsd"),
    ("agpl-3.0", "spdx agpl", f"{SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx agpl", f"{SPDX} agpl 3 0 or later"),
    ("apache-2.0", "spdx apache", f"{SPDX} apache 2 0"),
    ("artistic-2.0", "spdx artistic", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx bsl", f"{SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx cc0", f"{SPDX} cc0 1 0"),
    ("epl-2.0", "spdx epl", f"{SPDX} epl 2 0"),
    ("gpl-2.0", "spdx gpl", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx gpl", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx gpl", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx gpl", f"{SPDX} gpl 3 0 or later"),
    ("isc", "spdx isc", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx lgpl", f"{SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx lgpl", f"{SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx lgpl", f"{SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx lgpl", f"{SPDX} lgpl 3 0 or later"),
    ("mit", "spdx mit", f"{SPDX} mit"),
    ("mit-0", "spdx mit", f"{SPDX} mit 0"),
    ("mpl-2.0", "spdx mpl", f"{SPDX} mpl 2 0"),
    ("unlicense", "spdx unlicense", f"{SPDX} unlicense"),
    ("zlib", "spdx zlib", f"{SPDX} zlib"),
)

# Phrases from the license text itself.
LICENSE_TEXT_RULES = _build_rule_tier(
    95,
    (
        "apache-2.0",
        "asf apache",
        "licensed to the apache software foundation asf under one",
    ),
    (
        "beerware",
        "beer stuff",
        "this stuff is worth it you can buy me a beer in return",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "may (?:not )?be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived neighboring",
        "waived all copyright and related or neighboring rights",
    ),
    (
        "commons-clause",
        "sell grant",
        "does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted managed",
        "to third parties as a hosted or managed service",
    ),
    ("fsfap", "royalty medium", "are permitted in any medium without royalty provided"),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "hpnd",
        "fee documentation",
        "and its documentation for any purpose and without fee",
    ),
    (
        "isc",
        "fee hereby",
        "this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "good evil", "the software shall be used for good not evil"),
    (
        "mit",
        "obtaining",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("ofl-1.1", "reserved font", "with reserved font names?"),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    ("postgresql", "fee agreement", "without fee and without a written agreement"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# License URLs.
URL_RULES = _build_rule_tier(
    92,
    ("agpl", "gnu licenses agpl", "gnu org licenses agpl"),
    ("agpl-3.0", "gnu licenses agpl", "gnu org licenses agpl 3 0"),
    ("apache-2.0", "apache licenses", "apache org licenses license 2 0"),
    ("bsl-1.0", "boost txt", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons sa", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons zero", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse legal", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse legal", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu licenses gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu licenses gpl", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu licenses lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu licenses lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla mpl", "mozilla org mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl-1.1", "sil ofl", "scripts sil org ofl"),
)

# License names with a version or variant.
VARIANT_RULES = _build_rule_tier(
    90,
    ("0bsd", "bsd zero", "bsd zero clause|zero clause bsd"),
    ("afl-2.1", "academic", f"academic free {LICENSE} {VERSION}2 1"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {VERSION}3(?: 0)?"),
    ("agpl-3.0", "affero", f"{AGPL}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{AGPL}3(?: 0)? (?:of the {LICENSE} )?{LATER}"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    ("apsl-2.0", "apple source", f"apple public source {LICENSE} {VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2(?: 0)?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "simplified|freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:bsd 3 clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd clear", f"clear bsd {LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:(?:4|four) clause|original) bsd)(?: {LICENSE})?",
    ),
    ("busl-1.1", "business source", f"business source {LICENSE} {VERSION}1 1"),
    ("cc-by", "commons attribution", CC),
    ("cc-by-nc", "commons attribution", f"{CC} {NC}"),
    ("cc-by-nc-nd", "commons attribution", f"{CC} {NC} {ND}"),
    ("cc-by-nc-sa", "commons attribution", f"{CC} {NC} {SA}"),
    ("cc-by-nd", "commons attribution", f"{CC} {ND}"),
    ("cc-by-sa", "commons attribution", f"{CC} {SA}"),
    (
        "cc0-1.0",
        "creative commons",
        "creative commons (?:zero|cc0|public domain dedication)",
    ),
    ("cddl-1.0", "development distribution", f"{CDDL} {VERSION}1 0"),
    ("cddl-1.1", "development distribution", f"{CDDL} {VERSION}1 1"),
    (
        "cdla-permissive",
        "community permissive",
        f"community data {LICENSE} agreement permissive",
    ),
    (
        "cdla-sharing",
        "community sharing",
        f"community data {LICENSE} agreement sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("ecl-2.0", "educational", f"educational community {LICENSE} {VERSION}2(?: 0)?"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION}2(?: 0)?"),
    (
        "eupl-1.1",
        "european|eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    ("gfdl-1.1", "free documentation", f"{GFDL}1 1"),
    ("gfdl-1.2", "free documentation", f"{GFDL}1 2"),
    ("gfdl-1.3", "free documentation", f"{GFDL}1 3"),
    ("gpl-1.0", "general public", f"{GPL}1(?: 0)?"),
    ("gpl-2.0", "general public", f"{GPL}2(?: 0)?"),
    ("gpl-2.0", "general public", f"version 2 of the gnu general public {LICENSE}"),
    (
        "gpl-2.0-or-later",
        "general public",
        f"{GPL}2(?: 0)? (?:of the {LICENSE} )?{LATER}",
    ),
    ("gpl-3.0", "general public", f"{GPL}3(?: 0)?"),
    ("gpl-3.0", "general public", f"version 3 of the gnu general public {LICENSE}"),
    (
        "gpl-3.0-or-later",
        "general public",
        f"{GPL}3(?: 0)? (?:of the {LICENSE} )?{LATER}",
    ),
    ("lgpl-2.0", "lesser|library public", f"{LGPL}2(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "lesser|library public",
        f"{LGPL}2(?: 0)? (?:of the {LICENSE} )?{LATER}",
    ),
    ("lgpl-2.1", "lesser|library public", f"{LGPL}2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser|library public",
        f"{LGPL}2 1 (?:of the {LICENSE} )?{LATER}",
    ),
    ("lgpl-3.0", "lesser|library public", f"{LGPL}3(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser|library public",
        f"{LGPL}3(?: 0)? (?:of the {LICENSE} )?{LATER}",
    ),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {LICENSE} (?:either )?{VERSION}1 3[abc]?",
    ),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl-1.0", "mozilla", f"mozilla public {LICENSE} {VERSION}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION}2(?: 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION}2",
    ),
    ("ofl-1.1", "open font", f"(?:sil )?open font {LICENSE} {VERSION}1 1"),
    ("ogl-uk-3.0", "open government", f"open government {LICENSE} {VERSION}3(?: 0)?"),
    ("osl-3.0", "open software", f"open software {LICENSE} {VERSION}3(?: 0)?"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
)

# Abbreviations with a version or variant.
ABBREVIATION_RULES = _build_rule_tier(
    85,
    ("agpl-3.0", "agpl|agplv3|agpl3", "agpl ?v?3(?: 0)?"),
    ("apache-2.0", "apache under", f"under (?:the )?apache {VERSION}2(?: 0)?"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc-nd", "cc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc sa", "cc by nc sa"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("epl-1.0", "epl", "epl v?1 0"),
    ("epl-2.0", "epl", "epl v?2 0"),
    ("gpl-2.0", "gpl|gplv2|gpl2", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-2.0-or-later", "gpl|gplv2|gpl2", f"(?:gnu )?gpl ?v?2(?: 0)? {LATER}"),
    ("gpl-3.0", "gpl|gplv3|gpl3", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-3.0-or-later", "gpl|gplv3|gpl3", f"(?:gnu )?gpl ?v?3(?: 0)? {LATER}"),
    ("lgpl-2.1", "lgpl|lgplv2|lgpl2", "lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl|lgplv3|lgpl3", "lgpl ?v?3(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("mpl-2.0", "mpl|mplv2|mpl2", "mpl ?v?2(?: 0)?"),
)

# Exact matches for the three most common license names.
PLAIN_NAME_RULES = _build_rule_tier(
    80,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)

# Other unversioned license names, and license exceptions.
NAME_RULES = _build_rule_tier(
    80,
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl)"),
    ("apache", "apache", f"apache (?:software {LICENSE}|licence|licensed)"),
    ("apsl", "apple source", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"artistic {LICENSE}"),
    ("artistic", "perl itself", "same terms as perl itself"),
    ("beerware", "beerware|ware", f"beer ?ware {LICENSE}"),
    ("blueoak-1.0.0", "oak model", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl", "business source", f"business source {LICENSE}"),
    ("cddl", "development distribution", CDDL),
    ("cecill", "cecill", "cecill"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("commons-clause", "commons clause", "commons clause"),
    ("cpal-1.0", "common attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "common public", f"common public {LICENSE}"),
    ("cpol", "project open", f"code project open {LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "european union", f"european union public {LICENSE}"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gcc-exception", "gcc runtime", "gcc runtime library exception"),
    ("gfdl", "free documentation", f"free documentation {LICENSE}"),
    ("gpl", "general licence", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl", "lesser|library", f"(?:lesser|library) (?:general public {LICENSE}|gpl)"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "mit licence|licensed|style", f"mit (?:licence|licensed|style {LICENSE})"),
    ("mit", "mit licence|licencia|licenza", "(?:licence|licencia|licenza) mit"),
    ("mit", "mit lizenz", "unter der mit lizenz"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa|illinois", f"(?:ncsa|illinois) open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "open database", f"open database {LICENSE}"),
    ("odc-by-1.0", "commons attribution", f"open data commons attribution {LICENSE}"),
    ("ofl", "open font", f"open font {LICENSE}"),
    ("ogl", "open government", f"open government {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("openrail", "openrail|rail", f"open ?rail(?: m)? {LICENSE}"),
    ("openssl", "openssl|ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("opl", "open publication", f"open publication {LICENSE}"),
    ("osl", "open software", f"open software {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf", "python|psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("qpl-1.0", "q public", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "server side", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:notice and |and document )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

# Rights statements that do not name a license.
STATEMENT_RULES = _build_rule_tier(
    60,
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", "derechos reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    (
        "no-redistribution",
        "may not",
        "may not be (?:copied|reproduced|redistributed|republished)",
    ),
    ("no-redistribution", "part reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-text-mining",
        "mining",
        "rights (?:for|to) text and data mining(?: [^ ]+){0,8} reserved",
    ),
    (
        "non-commercial",
        "only commercial|noncommercial",
        f"for {NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "copying prohibited",
        "unauthori[sz]ed copying(?: [^ ]+){0,8} prohibited",
    ),
    (
        "public-domain",
        "domain",
        "(?:dedicated to|placed in|released into) the public domain",
    ),
    ("public-domain", "domain mark", "public domain mark"),
)

# Bare mentions.
HINT_RULES = _build_rule_tier(
    35,
    ("agpl", "agpl", "agpl"),
    ("cddl", "cddl", "cddl"),
    ("copyright-notice", "copyright|©", r"(?:copyright(?: c| ©)?|©) (?:19|20)\d\d"),
    ("creative-commons", "creative commons", "creative commons"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("public-domain", "public domain", "public domain"),
    ("some-rights-reserved", "rights reserved", "some rights reserved"),
)

RULES = (
    SPDX_TAG_RULES
    + LICENSE_TEXT_RULES
    + URL_RULES
    + VARIANT_RULES
    + ABBREVIATION_RULES
    + PLAIN_NAME_RULES
    + NAME_RULES
    + STATEMENT_RULES
    + HINT_RULES
)
