"""Detect and redact credentials using only native Spark expressions.

A high-recall regex finds candidates: long tokens, assigned values and private keys. A random forest
then filters out false positives based on length, character-class transitions, dictionary word
coverage, the document's path and context keywords. The forest is trained with MLlib and compiled
into a SQL expression. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starhouse.llm.expressions import let, exclusive_prefix_sums

# Common words in identifiers, paths, placeholders and long compound words.
DICTIONARY = tuple(
    "able access account action admin and api app application auth base bucket build cache change class client cloud "
    "code com config connection content controller count create data default delete description dev doc dummy enable "
    "env error event example factory false field file for form get handler here home host http image index info ing "
    "input insert inter item key lib list load local log main manager max ment message method min model module name "
    "net new node none null number object option org output package page pass password path placeholder port private "
    "process prod product project provider public read redacted replace request required resource response result "
    "sample secret server service session set setting source src start state static storage string system table "
    "test text the time tion token true type update url user util value version view web with word work your".split()
)
# Context keywords that indicate a credential, a non-secret identifier and sample data, respectively.
_SECRET_WORDS = "pass|pwd|secret|token|key|auth|bearer|credential|://[^/ ]*:$"
_IDENTIFIER_WORDS = "commit|sha|md5|hash|digest|checksum|integrity|etag|uuid|revision|version|(?<![a-z])id(?![a-z])"
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
# Paths likely to contain credentials, and paths likely to contain documentation or generated digests.
_SENSITIVE_PATHS = r"\.env|config|settings|secret|credential|deploy|\.pem"
_HARMLESS_PATHS = r"test|fixture|example|docs?/|readme|changelog|lock|\.sum"
# Credential prefixes of widely used services.
_ISSUER_PREFIXES = "^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|eyJ|-----BEGIN)"

_ASSIGNMENT_PATTERN = r"""[=:][ \t]*+"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        _ASSIGNMENT_PATTERN
        + r"""(?:["'][^\s"']{8,}+|(?!//)[^\s"'@&,;:<>(){}\[\]]{7,}[A-Za-z0-9=])""",
        r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+(?:==?+(?![\w\"']))?",
    ]
)
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SecretForest:
    """Trees compiled to SQL expressions over the feature array ``f``, plus the dictionary for feature extraction."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def find_candidates(
    docs: DataFrame, text_column: str = "text", path_column: str | None = None
) -> DataFrame:
    """Return one row per candidate, with the input ``row`` and the ``finding``, to label for ``train_forest``.

    A finding contains the ``candidate``, the context ``before`` and ``after`` it, and the document's ``path``.
    """
    findings = let(
        _split_on_candidates(_text_or_empty(text_column)),
        lambda parts: _build_findings(parts, _text_or_empty(path_column)),
    )
    return docs.select(struct("*").alias("row"), explode(findings).alias("finding"))


def train_forest(
    labelled: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 25,
    max_depth: int = 10,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train a random forest on a ``finding`` column and a boolean ``is_secret`` label.

    Uses at most ``max_findings`` rows, sampled by hash. Rows with a null finding or label are
    dropped, and at least one row must remain.
    """
    sample = (
        labelled.select("finding", "is_secret")
        .dropna()
        .orderBy(xxhash64("finding"))
        .limit(max_findings)
    )
    features = array_to_vector(_extract_features(col("finding"), dictionary))
    examples = sample.select(
        features.alias("features"), col("is_secret").cast("double").alias("label")
    ).cache()
    try:
        model = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=0).fit(
            examples
        )
    finally:
        examples.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(tuple(map(_tree_to_sql, tree_dumps)), tuple(dictionary))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    replacement: str = "[SECRET]",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Scan for secrets and return each input ``row`` as a struct, with its ``findings`` and ``redacted`` text.

    Each finding has a zero-based ``start`` and a ``length`` in characters, a ``score`` (the fraction
    of trees that classify it as a secret), and ``is_secret``, which is true when the score is at
    least ``threshold``. Only findings classified as secrets are redacted.

    A null text has no findings and stays null, and a null path is treated as empty. Each row is
    scanned in full and independently, so duplicate rows get the same result. Empty input returns no rows.
    """
    with_parts = docs.select(
        struct("*").alias("row"),
        _text_or_empty(path_column).alias("path"),
        _split_on_candidates(_text_or_empty(text_column)).alias("parts"),
    )
    with_findings = with_parts.withColumn(
        "found", let(col("parts"), lambda parts: _build_findings(parts, col("path")))
    )
    with_features = with_findings.withColumn(
        "features",
        transform(
            "found", lambda finding: _extract_features(finding, forest.dictionary)
        ),
    )
    scores_sql = (
        f"transform(features, f -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    )
    with_scores = with_features.withColumn("scores", expr(scores_sql))

    def build_scored_finding(entry: Column) -> Column:
        length = F.length(entry.found.candidate)
        return struct(
            (entry.offsets + entry.sizes - length).alias("start"),
            length.alias("length"),
            entry.scores.alias("score"),
            (entry.scores >= threshold).alias("is_secret"),
        )

    def redact(match: Column, score: Column) -> Column:
        return when(
            score >= threshold,
            concat(_extract_assignment_prefix(match), lit(replacement)),
        ).otherwise(match)

    gaps = col("parts.gaps")
    matches = col("parts.matches")
    sizes = F.slice(
        zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b)),
        1,
        size(matches),
    )
    with_offsets = with_scores.withColumn("sizes", sizes).withColumn(
        "offsets", exclusive_prefix_sums(col("sizes"))
    )
    segments = zip_with(
        gaps,
        zip_with(matches, "scores", redact),
        lambda gap, match: concat_ws("", gap, match),
    )
    return with_offsets.select(
        "row",
        transform(
            arrays_zip("found", "offsets", "sizes", "scores"), build_scored_finding
        ).alias("findings"),
        when(col("row")[text_column].isNotNull(), array_join(segments, "")).alias(
            "redacted"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` detects in the text column, preserving all rows and columns."""
    scanned = scan_secrets(
        docs, forest, threshold, text_column=text_column, path_column=path_column
    )
    columns = {name: col("row")[name] for name in docs.columns} | {
        text_column: col("redacted")
    }
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


def _text_or_empty(column: str | None) -> Column:
    return lit("") if column is None else coalesce(column, lit(""))


def _split_on_candidates(text: Column) -> Column:
    """Split text into a struct of the n candidate ``matches`` and the n + 1 ``gaps`` around them."""

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) == 0, array(text)).otherwise(
            split(text, _CANDIDATE_PATTERN)
        )
        return struct(matches.alias("matches"), gaps.alias("gaps"))

    return let(regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), with_gaps)


def _extract_assignment_prefix(match: Column) -> Column:
    return regexp_extract(match, f"""^{_ASSIGNMENT_PATTERN}["']?""", 0)


def _build_findings(parts: Column, path: Column) -> Column:
    def build_finding(match: Column, index: Column) -> Column:
        # A long variable name is matched separately, so include it in the context of its assigned value.
        name = when(F.length(parts.gaps[index]) <= 2, get(parts.matches, index - 1))
        before = concat_ws(
            "", name, parts.gaps[index], _extract_assignment_prefix(match)
        )
        return struct(
            substr(match, F.length(_extract_assignment_prefix(match)) + 1).alias(
                "candidate"
            ),
            substring_index(right(before, lit(_CONTEXT_CHARS)), "\n", -1).alias(
                "before"
            ),
            substring_index(
                left(parts.gaps[index + 1], lit(_CONTEXT_CHARS)), "\n", 1
            ).alias("after"),
            path.alias("path"),
        )

    return transform(parts.matches, build_finding)


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    candidate = finding.candidate
    length = greatest(F.length(finding.candidate), lit(1))
    before, after, path = (lower(finding[name]) for name in ("before", "after", "path"))
    dictionary_pattern = "|".join(
        sorted((re.escape(word.lower()) for word in dictionary), key=len, reverse=True)
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = [
        length,
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate("[0-9]"),
        match_rate("[^a-zA-Z0-9]"),
        1 - F.length(regexp_replace(lower(candidate), dictionary_pattern, "")) / length,
        candidate.rlike(_ISSUER_PREFIXES),
        path.rlike(_SENSITIVE_PATHS),
        path.rlike(_HARMLESS_PATHS),
        before.rlike(f"""{_ASSIGNMENT_PATTERN}["']?$"""),
        before.rlike(_SECRET_WORDS),
        before.rlike(rf"(?:{_IDENTIFIER_WORDS})[\d\W]*$"),
        concat_ws(" ", before, lower(candidate), after).rlike(_SAMPLE_WORDS),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _tree_to_sql(outline: Iterator[str]) -> str:
    """Recursively convert an MLlib tree's ``toDebugString`` lines (If/Else splits and Predict leaves) to SQL."""
    line = next(outline).strip()
    if line.startswith("Predict"):
        return str(int(float(line.split()[-1])))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(outline)
    _ = next(outline)
    right_sql = _tree_to_sql(outline)
    return f"if(f[{feature_idx}] <= {threshold}D, {left_sql}, {right_sql})"
