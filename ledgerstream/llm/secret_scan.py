"""Secrets in text: known forms by pattern, unknown ones by the entropy of sliding windows."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Assignments to names of secrets.  Only ASCII letters match in either case.
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes of candidates, narrowest first, and the bits per character that a random window has at least.
CLASSES = (("digits", re.compile(r"[0-9]+"), 2.5), ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
           ("letters", re.compile(r"[a-z]+|[A-Z]+"), 3.3), ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
#: Parts of a candidate, between slashes and equals signs, that are harmless: plain examples and identifiers in UUID form.
HARMLESS = re.compile(
    r"EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh|ABCDEFGH|wJalrXUtnFEMI|^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
#: Words joined by marks, with a short number at the end, have this form; so do random letters.
_LETTERS = re.compile(r"[A-Za-z/_=+-]*[0-9]{0,4}")
#: Each letter and those that often follow it in English, German, French and Spanish words and in names of code:
#: 97 % of all pairs in words, but fewer than half of the pairs in random letters.
FOLLOWERS = {x[0]: x[1:] for x in (
    "aabcdeghiklmnoprstuvwy baeijlorsuy cacehiklorstu dabdehilnorstuw eabcdefghiklmnopqrstuvwxyz faefilorstu gaehilnorstu "
    "habehilnorstuw iabcdefgilmnoprstvxz ja keis ladeilostuy mabeimopsu nabcdefghiklmnoprstuvw oabcdefgiklmnoprstuvw "
    "paefiloprstuy qu rabcdefghiklmnoprstuvwy sacdeghilmnoprstuy tabcdehilmnoprstuwyz uabcefgilmnoprstx vaei waehinor xaceipt "
    "yeinopst zeu").split()}
#: So many unusual pairs in one window show random letters.
UNUSUAL_PAIRS = 4
_BITS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Counts are updated by the one character that enters and the one that leaves.
    """
    counts = Counter(text[:window])
    total = best = sum(_BITS[n] for n in counts.values())
    for old, new in zip(text, text[window:]):
        if old != new:
            total += _BITS[counts[old] - 1] - _BITS[counts[old]]
            counts[old] -= 1
            total += _BITS[counts[new] + 1] - _BITS[counts[new]]
            counts[new] += 1
            best = min(best, total)
    size = min(window, len(text))
    return math.log2(size) - best / size if size else 0.0


def reads_as_words(text: str) -> bool:
    """Whether letters follow each other as in words in every window.  A capital after a small letter is half unusual."""
    unusual = [0.5 if a.islower() and b.isupper() else a.isalpha() and b.isalpha() and b.lower() not in FOLLOWERS[a.lower()]
               for a, b in zip(text, text[1:])]
    most = total = sum(unusual[:WINDOW - 1])
    for old, new in zip(unusual, unusual[WINDOW - 1:]):
        total += new - old
        most = max(most, total)
    return most < UNUSUAL_PAIRS


def looks_random(text: str) -> bool:
    """Whether a string has a window as mixed as random characters of its class, and does not consist of words."""
    if len(text) < WINDOW:
        return False
    least = next(bits for _, members, bits in CLASSES if members.fullmatch(text))
    return highest_entropy(text) >= least and not (_LETTERS.fullmatch(text) and reads_as_words(text))


def suspects(candidate: str) -> Iterator[str]:
    """What harmless parts leave of a candidate: the stretches between them, and the parts of each stretch."""
    stretch: list[str] = []
    for part in [*re.split("([/=])", candidate), None]:
        if part is not None and not HARMLESS.search(part):
            stretch.append(part)
            continue
        yield "".join(stretch)
        if len(stretch) > 1:
            yield from stretch
        stretch = []


def uncovered(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Candidate strings without what the ``known`` spans cover, in one walk over both."""
    known, at, reach = sorted(known), 0, 0
    for m in _CANDIDATE.finditer(text):
        start = max(m.start(), reach)
        while at < len(known) and known[at][0] < m.end():
            if start < known[at][0]:
                yield start, known[at][0]
            reach = max(reach, known[at][1])
            start, at = max(start, reach), at + 1
        if start < m.end():
            yield start, m.end()


def find_in_text(text: str) -> list[tuple[str, int, int]]:
    """Secrets as (kind, start, end) in code points, by start and then in the order of KINDS.

    An entropy span is what known forms leave of a candidate string, if it looks random, as a whole or in a
    part, apart from its harmless parts.
    """
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("entropy", a, b) for a, b in uncovered(text, [s[1:] for s in spans]) if any(map(looks_random, suspects(text[a:b])))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """Secrets of each whole text as an array of kind, start and end (code points, end exclusive).

    Kinds: ``assign`` is a value of 8 or more characters given to a password, secret, token or key;
    ``access`` an access key id; ``hex`` 32 or more hexadecimal digits; ``entropy`` any other string
    that looks random.  Null and empty texts have none.
    """
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_in_text(t.as_py() or "")] for t in texts], kind)

    return scan(text.cast("string"))
