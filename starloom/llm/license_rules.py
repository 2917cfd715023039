"""Signature rules for licence mentions: phrases of licence texts, and names of licences in a few wordings.

Patterns run on words that are lower-cased and joined by single spaces, so that "CC BY-NC
4.0" reads "cc by nc 4 0". A licence's rules are tried only where its keyword occurs, so
every match of its patterns must contain the keyword.
"""

from __future__ import annotations

from dataclasses import dataclass

from starloom.llm.license_phrases import PHRASES

#: label, keyword, name as a pattern, versions
LICENCES = [
    ("apache", "apache", "apache(?: software)?", ("2 0", "1 1", "1 0")),
    ("mit", "mit", "mit", ()),
    ("mit-0", "mit no attribution", "mit no attribution", ()),
    ("bsd", "bsd", "(?:(?:new|modified|simplified|original) )?bsd", ("0 clause", "1 clause", "2 clause", "3 clause", "4 clause")),
    ("gpl", "general public", "(?:gnu )?general public", ("1", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", "lesser general public", "(?:gnu )?lesser general public", ("2 1", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2 1", "3", "3 0")),
    ("agpl", "affero general public", "(?:gnu )?affero general public", ("1", "3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3", "3 0")),
    ("gfdl", "free documentation", "(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("mpl", "mozilla public", "mozilla public", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public", "eclipse public", ("1 0", "2 0")),
    ("eupl", "european union public", "european union public", ("1 0", "1 1", "1 2")),
    ("cddl", "common development and distribution", "common development and distribution", ("1 0", "1 1")),
    ("cpl", "common public", "common public", ("1 0",)),
    ("artistic", "artistic", "(?:perl )?artistic", ("1 0", "2 0")),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("isc", "isc", "isc", ()),
    ("boost", "boost software", "boost software", ("1 0",)),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("1", "2")),
    ("ofl", "open font", "(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "open database", "open database", ("1 0",)),
    ("openssl", "openssl", "openssl", ()),
    ("php", "php", "php", ("3 0", "3 01")),
    ("python", "python software foundation", "python software foundation", ("2",)),
    ("postgresql", "postgresql", "postgresql", ()),
    ("ms-pl", "microsoft public", "microsoft public", ()),
    ("cc0", "cc0", "(?:creative commons )?cc0", ("1 0",)),
    ("cc-by-nc-sa", "nc sa", "cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "nc nd", "cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "by nc", "cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "by nd", "cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "by sa", "cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", "cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "commons attribution", "creative commons attribution", ("2 0", "2 5", "3 0", "4 0")),
]

GRANTED = "(?:licen[cs]ed|released|distributed|available|published|provided|covered)"
TERMS = "(?: the)?(?: terms of)?(?: the)?"
GRANT = f"{GRANTED} (?:under|by){TERMS}"
WORD = " licen[cs]e(?: agreement)?"
#: also names of those who make software: "provided by MIT" grants no licence, "provided under MIT" does
MAKERS = {"mit", "isc", "php", "postgresql"}


@dataclass(frozen=True)
class Rule:
    """priority: a match inside another of higher priority is not reported; sure: how far a match shows that the licence applies."""

    label: str
    keyword: str
    pattern: str
    priority: int
    sure: float


def rules() -> list[Rule]:
    """All phrases, and each licence granted, tagged and mentioned, with each version and without."""
    made = [Rule(label, keyword, pattern, 5, 0.9) for keyword, phrases in PHRASES.items() for label, pattern in phrases]
    for label, keyword, name, versions in LICENCES:
        granted = f"(?:{GRANT} {name}{WORD}|{GRANTED} under{TERMS} {name})" if label in MAKERS else f"{GRANT} {name}(?:{WORD})?"
        for version in (*versions, ""):
            own = f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}" if version else label
            number = f"(?:(?: version| v)? | v){version}" if version else ""
            better = 2 if version else 0
            made += [
                Rule(own, keyword, f"{granted}{number}", 5 + better, 1.0),
                Rule(own, keyword, f"spdx licen[cs]e identifier {name}(?: {version})?" if version else f"spdx licen[cs]e identifier {name}", 4 + better, 1.0),
                Rule(own, keyword, f"{name}{WORD}{number}", 2 + better, 0.7),
            ]
            if version:
                made.append(Rule(own, keyword, f"{name}{number}", 3, 0.6))
    return made
