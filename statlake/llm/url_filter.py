"""Allow and block rules for URLs, all matched in one pass over each URL.

Rules are globs over ``.host/path``: ``*`` stands for any run of characters but ``/``,
and ``**`` for any run.  Site rules read the path as it is written; globs for unwanted
pages read a canonical form, so that ``/ADS/`` and ``/%61ds/`` are the same to them.
The globs of each kind form one bit-parallel automaton: every glob has a bit for each of its literal characters and
one for its start, packed into as many 64-bit words as needed.  Reading a character
shifts all bits on by one place where the next literal fits, and keeps those at a
wildcard that takes the character (Shift-And).
"""

from __future__ import annotations

import re
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statlake.llm.batches import slices, texts_of
from statlake.sources.tables import read_table

#: Host and path rules; the longest that fits a URL decides.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}

#: Sites and pages without text worth keeping, where no site rule decides.
UNWANTED = ("**casino**", "**pills**", "**porn**", "**.spam**", "**/spam**", "**.xxx/**", "**/ads/**", "**/cart/**",
            "**/login**", "**/wp-admin/**", "**/search/**")

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without a ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


def canonical(host: str, path: str) -> bytes:
    """``.host/path`` in lower case: escapes decoded, no port, no closing dot, single slashes and no ``/./``."""
    host = re.sub(r":\d*$", "", host).rstrip(".")
    read = re.sub(rb"/(\.?/)+", b"/", unquote_to_bytes(path or "/"))
    return f".{host}".encode() + read.lower()


class GlobAutomaton:
    """Tells for each text which of many globs match it as a whole."""

    def __init__(self, globs: list[str]):
        literals, stays, self.ends = [], [], []
        for glob in globs:
            literals.append(None)  # the start of a glob
            stays.append("")
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.S):
                if part[:1] == b"*":
                    stays[-1] = max(stays[-1], part.decode())
                else:
                    literals.append(part[0])
                    stays.append("")
            self.ends.append(len(literals) - 1)
        self.words = len(literals) // 64 + 1
        starts = np.array([k for k, c in enumerate(literals) if c is None])
        bits = np.zeros((256, self.words * 64), bool)
        keep = np.zeros((256, self.words * 64), bool)
        for k, (literal, stay) in enumerate(zip(literals, stays, strict=True)):
            if literal is not None:
                bits[literal, k] = True
            keep[:, k] = bool(stay)
            if stay == "*":
                keep[ord("/"), k] = False
        first = np.zeros((1, self.words * 64), bool)
        first[0, starts] = True
        self.fits, self.keeps, self.first = map(self._packed, (bits, keep, first))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def match(self, texts: list[bytes]) -> np.ndarray:
        """texts x globs, true where the glob matches."""
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        lengths = np.array([len(texts[k]) for k in order])
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        letters = np.frombuffer(b"".join(texts[k] for k in order), np.uint8)
        state = np.repeat(self.first, len(texts), 0)
        for t in range(lengths.max(initial=0)):
            n = np.searchsorted(-lengths, -t)  # the texts longer than t come first
            read, now = letters[offsets[:n] + t], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.fits[read]) | (now & self.keeps[read])
        bits = np.unpackbits(state.view(np.uint8), axis=1, bitorder="little")[:, self.ends].astype(bool)
        out = np.empty_like(bits)
        out[order] = bits
        return out


def judge_urls(pages: DataFrame, site_rules: dict[str, str] = SITE_RULES,
               unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, pattern.

    A site rule such as ``example.com/en/`` fits its host and all subdomains if the path
    starts with the rule's; the longest one that fits gives rule and verdict.  Otherwise
    rule is null, and the verdict is block if an unwanted glob matches (returned as
    pattern), else allow.  A null or empty URL, or one without ``://``, has an empty
    host and path and is allowed.  Repeated rows are judged each on its own; other
    columns are ignored.
    """
    rules = sorted(site_rules, key=len, reverse=True)
    sites, globs = GlobAutomaton([f"*.{r}**" for r in rules]), GlobAutomaton(list(unwanted))

    def run(batches):
        for batch in slices(batches):
            parts = [host_and_path(u) for u in batch["text"].to_pylist()]
            matches = np.hstack([sites.match([f".{host}{path}".encode() for host, path in parts]),
                                 globs.match([canonical(host, path) for host, path in parts])])
            rows = []
            for (host, path), found in zip(parts, matches, strict=True):
                at = int(found.argmax()) if found.any() else None
                if at is None:
                    rows.append((host, path, None, "allow", None))
                elif at < len(rules):
                    rows.append((host, path, rules[at], site_rules[rules[at]], None))
                else:
                    rows.append((host, path, None, "block", unwanted[at - len(rules)]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.string()) for c in zip(*rows, strict=True))],
                ["page_id", "host", "path", "rule", "verdict", "pattern"])

    schema = "page_id long, host string, path string, rule string, verdict string, pattern string"
    return texts_of(pages, "page_id", "url").mapInArrow(run, schema)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
