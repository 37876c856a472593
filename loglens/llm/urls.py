"""URL filtering: classify pages by allow/block rules, falling back to a weighted vocabulary of unwanted terms."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import (
    arrow_schema,
    passthrough_columns,
    restore_passthrough_columns,
    to_valid_utf8,
    expand_struct,
)
from loglens.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"
# A URL is blocked when the total weight of its distinct terms reaches this threshold. One strict term is enough.
BLOCKING_WEIGHT = 6

# Terms that indicate adult, gambling, pharma spam and piracy sites anywhere in a URL.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "levitra",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Weights of terms that legitimate sites also use. Blocking requires two of the higher-weighted terms, or any three.
SOFT_TERMS = {
    "adult": 3,
    "bet": 3,
    "bets": 3,
    "betting": 3,
    "cheap": 3,
    "crack": 3,
    "escort": 3,
    "free": 3,
    "jackpot": 3,
    "loans": 3,
    "nude": 3,
    "payday": 3,
    "pills": 3,
    "poker": 3,
    "replica": 3,
    "sex": 3,
    "slots": 3,
    "spam": 3,
    "ads": 2,
    "bonus": 2,
    "buy": 2,
    "click": 2,
    "dating": 2,
    "discount": 2,
    "prize": 2,
    "track": 2,
    "win": 2,
}

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "terms array<string>, n_strict long, n_soft long, weight long"


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase ``strict`` terms, any one of which blocks a URL, and weighted ``soft`` terms."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)

    def __post_init__(self) -> None:
        if not all(0 < weight < BLOCKING_WEIGHT for weight in self.soft.values()):
            raise ValueError(
                f"a soft term must weigh more than 0 and less than {BLOCKING_WEIGHT}"
            )
        if not all(term and term == term.lower() for term in self.weights):
            raise ValueError("terms must be in lower case and not empty")

    @property
    def weights(self) -> dict[str, int]:
        """The weight of every term."""
        return {**self.soft, **dict.fromkeys(self.strict, BLOCKING_WEIGHT)}


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = Vocabulary(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the matched ``terms`` with their counts and ``weight``.

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains by path prefix.
    The longest matching rule takes precedence, with ties resolved in favour of blocking. If no rule matches,
    the vocabulary determines the verdict. Terms are matched against the whole decoded URL and must not be
    adjacent to a letter, so ``sex`` does not match ``essex``. Repeated terms count once.

    A URL that is null or lacks ``://`` has an empty host and path. Null and empty URLs are allowed.
    Rows are classified independently, regardless of length, and none are dropped. Existing columns with
    the same names as the added ones are replaced.
    """
    url_col = F.coalesce(to_valid_utf8(url), F.lit(""))
    host = F.translate(
        F.regexp_extract(url_col, _HOST_AND_PATH_REGEX, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url_col, _HOST_AND_PATH_REGEX, 2)
    parsed = pages.select(
        *passthrough_columns(pages),
        url_col.alias("address"),
        host.alias("host"),
        path.alias("path"),
    )
    scored = expand_struct(
        parsed, _find_term_hits(F.col("address"), vocabulary.weights)
    )
    best_rule = F.array_max("fitting")
    term_verdict = F.when(F.col("weight") >= BLOCKING_WEIGHT, BLOCK).otherwise(ALLOW)
    classified = _with_matching_rules(scored, rules or {}).withColumns(
        {
            "rule": best_rule["rule"],
            "verdict": F.coalesce(best_rule["verdict"], term_verdict),
        }
    )
    return restore_passthrough_columns(
        classified,
        "host",
        "path",
        "rule",
        "verdict",
        "terms",
        "n_strict",
        "n_soft",
        "weight",
    )


def _with_matching_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add matching rules with one host-suffix join per domain depth, so per-row cost does not grow with rule count."""
    rules_type = (
        "array<struct<length: int, verdict: string, rule: string, path: string>>"
    )
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for rule, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK) or not (
            parts := re.fullmatch(r"([^/]+)(.*)", rule)
        ):
            raise ValueError(f"not a rule: {verdict} {rule}")
        domain, path = parts[1].lower(), parts[2]
        rules_by_depth[domain.count(".") + 1][domain].append(
            (len(rule), verdict, rule, path)
        )

    pages = pages.withColumn("fitting", F.array().cast(rules_type))
    schema = arrow_schema(f"domain string, rules {rules_type}")
    for depth, rules_by_domain in rules_by_depth.items():
        arrow_table = pa.table(
            [list(rules_by_domain), list(rules_by_domain.values())], schema=schema
        )
        keyed = pages.withColumn("domain", F.substring_index("host", ".", -depth))
        lookup = pages.sparkSession.createDataFrame(arrow_table)
        joined = join_lookup(
            keyed,
            lookup,
            "domain",
            "left",
            lookup_bytes=arrow_table.nbytes + 128 * len(rules),
        )
        path_matches = F.filter(
            "rules", lambda rule: F.col("path").startswith(rule["path"])
        )
        pages = joined.withColumn(
            "fitting", F.coalesce(F.concat("fitting", path_matches), "fitting")
        ).drop(*schema.names)
    return pages


def _find_term_hits(url_col: Column, weights: dict[str, int]) -> Column:
    """Find and score the distinct terms in a URL in one pass of an Aho-Corasick automaton."""
    hits_type = pa.struct(arrow_schema(_HITS_SCHEMA))

    @F.arrow_udf(_HITS_SCHEMA)
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def score_url(url: str) -> tuple[list[str], int, int, int]:
            padded = f" {unquote(url).lower()} "
            terms = {
                term
                for end_index, term in (automaton.iter(padded) if weights else ())
                if not (
                    padded[end_index - len(term)].isalpha()
                    or padded[end_index + 1].isalpha()
                )
            }
            n_strict = sum(weights[term] == BLOCKING_WEIGHT for term in terms)
            return (
                sorted(terms),
                n_strict,
                len(terms) - n_strict,
                sum(weights[term] for term in terms),
            )

        for urls in batches:
            yield pa.array(map(score_url, urls.to_pylist()), hits_type)

    return find_terms(url_col)
