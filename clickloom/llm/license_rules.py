"""Signature rules for detecting licenses and rights notices.

Patterns match whole words in normalized text, where A-Z is lowercased and each run of ASCII
punctuation and whitespace is replaced by one space: "GPL-2.0+" becomes "gpl 2 0". A rule runs only
on texts that contain its keyword, so every match of the pattern must include the keyword as a word.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities, also used as confidence percentages.
MENTION = 40
NOTICE = 60
NAME = 75
WORDING = 85
VERSION = 90
TAG = 100

# Upper bound on the number of words any pattern matches.
MAX_WORDS = 40


class Rule(NamedTuple):
    """A rule that assigns ``label`` to ``pattern`` matches in texts with the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int


# Phrases that are always reported, regardless of overlapping matches.
BASE_RULES = (
    Rule("cc-by", "cc", "cc by", NAME),
    Rule("gpl", "general", "general public license", NAME),
    Rule("reserved", "reserved", "all rights reserved", NOTICE),
)

LICENSE = "licen[cs]e"

# Versioned licenses: (label, keyword, name pattern, versions).
VERSIONED_NAMES = (
    ("afl", "academic", f"academic free {LICENSE}", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {LICENSE}|gpl)", "1.0 3.0"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}", "1.0 1.1 2.0"),
    ("apsl", "apple", f"apple public source {LICENSE}", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", f"(?:perl|the) artistic {LICENSE}", "1.0 2.0"),
    ("blueoak", "oak", f"blue oak model {LICENSE}", "1.0"),
    ("bsl", "boost", f"boost software {LICENSE}", "1.0"),
    ("busl", "business", f"business source {LICENSE}", "1.1"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {LICENSE}",
        "1.0 1.1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"community data {LICENSE} agreement permissive",
        "1.0 2.0",
    ),
    ("cdla-sharing", "sharing", f"community data {LICENSE} agreement sharing", "1.0"),
    ("cecill", "cecill", f"cecill(?: free software)?(?: {LICENSE})?", "1.1 2.0 2.1"),
    ("cpal", "attribution", f"common public attribution {LICENSE}", "1.0"),
    ("cpl", "common", f"common public {LICENSE}", "1.0"),
    ("ecl", "educational", f"educational community {LICENSE}", "1.0 2.0"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}", "1.0 2.0"),
    ("elastic", "elastic", f"elastic {LICENSE}", "2.0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}", "1.0 2.0"),
    ("etalab", "ouverte", "licence ouverte", "1.0 2.0"),
    ("eupl", "european", f"european union public {LICENSE}", "1.0 1.1 1.2"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {LICENSE}", "1.1 1.2 1.3"),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE}", "1.0 2.0 3.0"),
    ("ipl", "ibm", f"ibm public {LICENSE}", "1.0"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {LICENSE}|gpl)", "2.1 3.0"),
    ("lgpl", "library", f"(?:gnu )?library general public {LICENSE}", "2.0"),
    ("lppl", "latex", f"latex project public {LICENSE}", "1.2 1.3 1.3c"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}", "1.0 1.1 2.0"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {LICENSE}|psl)", "1.0 2.0"),
    ("npl", "netscape", f"netscape public {LICENSE}", "1.0 1.1"),
    ("odbl", "database", f"open database {LICENSE}", "1.0"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}", "1.0"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}", "1.0 1.1"),
    ("ogl", "government", f"open government {LICENSE}", "1.0 2.0 3.0"),
    ("oldap", "openldap", f"openldap public {LICENSE}", "2.8"),
    ("osl", "software", f"open software {LICENSE}", "1.0 2.0 2.1 3.0"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}", "1.0"),
    ("php", "php", f"php {LICENSE}", "3.0 3.01"),
    ("psf", "python", f"python software foundation {LICENSE}", "2.0"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}", "1.1 1.5"),
    ("sspl", "server", f"server side public {LICENSE}", "1.0"),
    ("upl", "permissive", f"universal permissive {LICENSE}", "1.0"),
    ("zpl", "zope", f"zope public {LICENSE}", "2.0 2.1"),
)

# Abbreviations that identify a license even without a version.
UNAMBIGUOUS_ABBREVIATIONS = (
    "agpl",
    "cddl",
    "eupl",
    "gfdl",
    "gpl",
    "lgpl",
    "lppl",
    "odbl",
    "sspl",
)

# Creative Commons abbreviations, their spelled-out conditions, and versions.
NON_COMMERCIAL = "non ?commercial"
NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
CREATIVE_COMMONS_TERMS = (
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", f"attribution {NO_DERIVATIVES}"),
    ("by-nc", f"attribution {NON_COMMERCIAL}"),
    ("by-nc-sa", f"attribution {NON_COMMERCIAL} share ?alike"),
    ("by-nc-nd", f"attribution {NON_COMMERCIAL} {NO_DERIVATIVES}"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Unversioned licenses: (label, keyword, name pattern).
UNVERSIONED_NAMES = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:bsd (?:4|four) clause|original bsd)(?: {LICENSE})?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit", "mit", f"mit (?:x11 |style )?{LICENSE}d?"),
    ("mit", "mit", f"{LICENSE}(?:d under(?: the)?)? mit"),
    ("mit-0", "mit", f"mit no attribution(?: {LICENSE})?"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("openrail", "openrail", "(?:creativeml )?openrail(?: m)?"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {NON_COMMERCIAL}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document| notice and)? {LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
)

# Excerpts from the license texts: (label, keyword, phrase pattern).
LICENSE_PHRASES = (
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    ("apache-2.0", "apache", "licensed to the apache software foundation"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,16}?used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("isc", "fee", "distribute this software for any purpose with or without fee"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("mit", "hereby", "hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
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

# Rights notices that do not name a license: (label, keyword, notice pattern).
NOTICES = (
    ("copyright", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
    ("no-ai-training", "training", "not be used for (?:ai|machine learning) training"),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:is |are )?(?:prohibited|reserved)",
    ),
    ("non-commercial", "only", f"{NON_COMMERCIAL} (?:use|purposes) only"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|use) (?:\S+ ){0,10}?prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    ("public-domain", "domain", "(?:released|placed|is) in(?:to)? the public domain"),
    ("public-domain", "domain", "dedicated to the public domain"),
    ("public-domain", "domain", "public domain mark"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio p[úÚu]blico"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
)

SPDX_TAG = "spdx license identifier"
PUBLISHER_PATTERN = "(?:as published by the free software foundation )?(?:either )?"


def build_signature_rules() -> list[Rule]:
    """Return all rules by descending priority, preserving definition order for ties."""
    rules = [
        *BASE_RULES,
        *_versioned_rules(),
        *_creative_commons_rules(),
        *[Rule(*entry, NAME) for entry in UNVERSIONED_NAMES],
        *[Rule(*entry, WORDING) for entry in LICENSE_PHRASES],
        *[Rule(*entry, NOTICE) for entry in NOTICES],
        *[Rule(name, name, name, MENTION) for name in UNAMBIGUOUS_ABBREVIATIONS],
    ]
    versioned_labels = [rule.label for rule in rules if rule.priority == VERSION]
    for label in versioned_labels + [label for label, _, _ in UNVERSIONED_NAMES]:
        rules.append(
            Rule(label, "spdx", f"{SPDX_TAG} {_identifier_to_words(label)}", TAG)
        )
    return sorted(dict.fromkeys(rules), key=lambda rule: -rule.priority)


def _identifier_to_words(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


def _version_pattern(version: str) -> str:
    """Build a version regex. The pattern for 2.0 also matches "2", but not the "2" in "2.1"."""
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! \d ))" if minor == "0" else f"{major} {minor}"


def _versioned_rules() -> Iterator[Rule]:
    for family, keyword, name, versions in VERSIONED_NAMES:
        yield Rule(family, keyword, name, NAME)
        short_name = _identifier_to_words(family)
        for version in versions.split():
            label = f"{family}-{version}"
            number_pattern = _version_pattern(version)
            version_suffix = f"(?:version |ver |v ?)?{number_pattern}"
            name_first = f"{name} (?:{short_name} )?{PUBLISHER_PATTERN}{version_suffix}"
            version_first = f"version {number_pattern} of (?:the )?{name}"
            yield Rule(label, keyword, f"{name_first}|{version_first}", VERSION)
            if family in UNAMBIGUOUS_ABBREVIATIONS:
                yield Rule(label, family, f"{family} {version_suffix}", VERSION)
                yield Rule(
                    label,
                    f"{family}v{version[0]}",
                    f"{family}v{number_pattern}",
                    VERSION,
                )
            else:
                short_pattern = f"{short_name} {version_suffix}"
                context_pattern = f"(?:under|{LICENSE}s?) (?:the )?{short_pattern}|{short_pattern} {LICENSE}"
                yield Rule(label, short_name.split()[0], context_pattern, VERSION)


def _creative_commons_rules() -> Iterator[Rule]:
    for terms, conditions in CREATIVE_COMMONS_TERMS:
        names_by_keyword = {
            "cc": f"cc {_identifier_to_words(terms)}",
            "commons": f"creative commons (?:{conditions}|{_identifier_to_words(terms)})",
            "creativecommons": f"creativecommons org licenses {_identifier_to_words(terms)}",
        }
        for keyword, name in names_by_keyword.items():
            yield Rule(f"cc-{terms}", keyword, name, NAME)
            for version in CREATIVE_COMMONS_VERSIONS:
                pattern = f"{name} (?:{LICENSE} )?v?{_identifier_to_words(version)}"
                yield Rule(f"cc-{terms}-{version}", keyword, pattern, VERSION)
