"""Classify URLs with site rules, falling back to a weighted vocabulary when no rule matches.

One Aho-Corasick automaton finds all terms in a single pass over each URL. There is no shuffle, so
a host that accounts for most pages does not cause skew.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag an adult, gambling, drug-selling or spam site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "link farm",
    "payday loan",
    "payday loans",
    "porn",
    "porno",
    "spam farm",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that also have legitimate uses, weighted by how strongly they indicate such a site.
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.5,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "bonus": 0.5,
    "cam": 0.5,
    "cheap": 1.0,
    "click": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "jackpot": 1.5,
    "loan": 1.0,
    "nude": 1.5,
    "pharmacy": 1.0,
    "pills": 1.5,
    "poker": 1.5,
    "replica": 1.0,
    "sex": 1.5,
    "slots": 1.0,
    "spam": 1.0,
    "torrent": 1.0,
    "track": 1.0,
    "win": 0.5,
    "x": 0.5,
}

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SEPARATORS_TO_SPACES = str.maketrans("-_+.", "    ")
_TERMS = pa.list_(pa.string())
_URL_CHECK = pa.struct(
    {
        "host": pa.string(),
        "path": pa.string(),
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_terms": _TERMS,
        "soft_terms": _TERMS,
        "n_hits": pa.int64(),
        "soft_weight": pa.float64(),
    }
)


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any strict term, or ``min_soft_terms`` distinct soft terms reaching ``min_soft_weight``.

    Terms are lowercase. A space in a term matches any of ``- _ + .`` or a space in the URL.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def matcher(self) -> Callable[[str], list[str]]:
        """Return a function that finds every term occurrence not directly preceded or followed by a letter."""
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term.translate(_SEPARATORS_TO_SPACES), term)
        automaton.make_automaton()

        def find_terms(url: str) -> list[str]:
            text = f" {unquote(url).lower().translate(_SEPARATORS_TO_SPACES)} "
            matches = automaton.iter(text, 1, len(text) - 1) if len(automaton) else ()
            return [
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            ]

        return find_terms


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add a ``url_check`` struct column with the host, path, matching rule, verdict and matched terms.

    The matching rule with the longest host plus path takes precedence; ties go to the longer host,
    then to ``block``. If no rule matches, the vocabulary is applied to the whole percent-decoded URL. A null URL
    or one without ``://`` has an empty host and path; a null URL matches no terms and is allowed. Rows are
    classified independently, so duplicates get the same verdict. An existing ``url_check`` column is replaced.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), _ASCII_UPPER, _ASCII_UPPER.lower()
    )
    url_check_udf = _make_url_check_udf(rules, vocabulary or Vocabulary())
    return pages.withColumn(
        "url_check", url_check_udf(url, host, F.regexp_extract(url, _HOST_AND_PATH, 2))
    )


def _make_url_check_udf(
    rules: Sequence[SiteRule], vocabulary: Vocabulary
) -> Callable[..., Column]:
    rules_by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, got {rule.verdict!r}")
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    strict_terms = frozenset(vocabulary.strict)

    def find_longest_matching_rule(host: str, path: str) -> SiteRule | None:
        labels = host.split(".")[-max_labels:] if max_labels else []
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in rules_by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    def classify_url(hits: list[str], host: str, path: str) -> tuple:
        strict = sorted(strict_terms.intersection(hits))
        soft = sorted(set(hits) - strict_terms)
        soft_weight = float(sum(vocabulary.soft[term] for term in soft))
        is_flagged = strict or (
            len(soft) >= vocabulary.min_soft_terms
            and soft_weight >= vocabulary.min_soft_weight
        )
        rule = find_longest_matching_rule(host, path)
        verdict = rule.verdict if rule else BLOCK if is_flagged else ALLOW
        return (
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
            strict,
            soft,
            len(hits),
            soft_weight,
        )

    def classify_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        find_terms = vocabulary.matcher()
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [classify_url(find_terms(url), host, path) for url, host, path in rows],
                _URL_CHECK,
            )

    return F.arrow_udf(classify_batches, from_arrow_type(_URL_CHECK))
