"""Secret detection using known patterns and randomness tests, running entirely in the JVM.

Unlike words, secret keys are random. Every long token is tested for uniform randomness in its encoding, and those that
pass are reported. Cutoffs are calibrated per encoding and length bucket from all tokens in the corpus: the tests have
little power on short tokens, which are mostly words, but are conclusive on long ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from dwellflow.llm import randomness
from dwellflow.llm.frames import text_or_empty
from dwellflow.llm.spans import (
    sort_by_start,
    find_spans,
    let,
    empty_spans,
    replace_spans,
    with_values,
)

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}+"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{32,}+"
_TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# P-values are binned into log-scale grades, with this many per factor of ten. Higher grades mean smaller p-values.
_GRADES_PER_DECADE = 8
_MAX_GRADE = 20 * _GRADES_PER_DECADE


@dataclass(frozen=True)
class ScanSettings:
    """Thresholds that control which tokens are reported as random."""

    min_length: int = 16
    false_dismissals: float = 0.02
    """The fraction of rejected tokens that may be truly random, controlled by the Benjamini-Hochberg procedure."""
    false_alarms: float = 0.05
    """The fraction of reported tokens that may be non-random, based on Storey's estimate of the truly random count."""
    plausible_p: float = 0.1
    """Tokens with at least this p-value are always reported, and their count is used for Storey's estimate."""

    @property
    def token_pattern(self) -> str:
        return f"(?<!{_TOKEN_CHARACTER_PATTERN}){_TOKEN_CHARACTER_PATTERN}{{{max(self.min_length, 3)},}}+"


def find_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Spans are sorted by start, then by kind in this order:

    - ``assign``: a password, secret, token or API key that is assigned a value of 8 characters or more.
    - ``access``: ``AKIA`` followed by 12 or more uppercase letters or digits.
    - ``hex``: 32 or more lowercase hexadecimal digits.
    - ``random``: a token that passes the randomness tests, whether or not it also matches a pattern.

    Offsets are in code points and ends are exclusive. Null or empty text has no spans, text is never truncated, and
    duplicate rows are reported and counted separately.
    """
    spans = _secret_spans(docs, settings)
    return docs.select(
        "doc_id", transform(spans, lambda span: span.dropFields("value")).alias("spans")
    )


def mask_secrets(
    docs: DataFrame, settings: ScanSettings = ScanSettings(), mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the spans detected by `find_secrets` in ``text``. Null text stays null."""
    replacements = with_values(_secret_spans(docs, settings), lambda _: lit(mask))
    return docs.withColumn("text", replace_spans(col("text"), replacements))


def compute_randomness_cutoffs(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Compute ``n_tokens`` and ``cutoff`` (the lowest rejected grade) per ``stratum`` of encoding and length."""
    tokens_df = docs.select(
        explode(
            regexp_extract_all(text_or_empty(), lit(settings.token_pattern), 0)
        ).alias("token")
    )
    histogram_df = (
        tokens_df.select(inline(array(_grade_token(col("token")))))
        .groupBy("stratum", "grade")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    grade = col("grade")
    count = col("count")
    max_plausible_grade = _p_value_to_grade(lit(settings.plausible_p))
    counts_df = histogram_df.withColumns(
        {
            "n_tokens": F.sum(count).over(stratum_window),
            "as_good": F.sum(count).over(stratum_window.orderBy(grade)),
            "plausible": F.sum(
                when(grade <= max_plausible_grade, count).otherwise(0)
            ).over(stratum_window),
        }
    )
    p_value_rank = col("n_tokens") - col("as_good") + count
    is_significant = _max_p_value_for_grade(
        grade
    ) <= settings.false_dismissals * p_value_rank / col("n_tokens")
    estimated_random_count = (col("plausible") + 1) / (
        1 - _max_p_value_for_grade(max_plausible_grade + 1)
    )
    has_low_precision = estimated_random_count * (
        1 - _max_p_value_for_grade(grade + 1)
    ) < (1 - settings.false_alarms) * col("as_good")
    rejected_grade = when(
        (grade > max_plausible_grade) & (is_significant | has_low_precision), grade
    ).otherwise(_MAX_GRADE)
    return counts_df.groupBy("stratum", "n_tokens").agg(
        F.min(rejected_grade).alias("cutoff")
    )


def _secret_spans(docs: DataFrame, settings: ScanSettings) -> Column:
    """Build the expression for all secret spans.

    Each encoding has at most 62 length buckets, so the cutoffs are small enough to collect into a map literal.
    """
    cutoffs = sorted(compute_randomness_cutoffs(docs, settings).collect())
    cutoff_by_stratum = map_from_arrays(
        lit([row.stratum for row in cutoffs]).cast("array<string>"),
        lit([row.cutoff for row in cutoffs]).cast("array<int>"),
    )

    def is_random(token: Column) -> Column:
        return let(
            _grade_token(token.value),
            lambda result: result.grade < cutoff_by_stratum[result.stratum],
        )

    text = text_or_empty()
    random_spans = F.filter(
        find_spans(text, RANDOM_KIND, settings.token_pattern), is_random
    )
    return sort_by_start(concat(_known_secret_spans(text), random_spans))


def _known_secret_spans(text: Column) -> Column:
    assignments = F.filter(
        find_spans(text, "assign", _ASSIGNMENT_PATTERN),
        lambda span: length(regexp_extract(span.value, _ASSIGNMENT_PATTERN, 1))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    return concat(
        when(text.contains("=") | text.contains(":"), assignments).otherwise(
            empty_spans()
        ),
        find_spans(text, "access", _ACCESS_KEY_PATTERN),
        find_spans(text, "hex", _HEX_PATTERN),
    )


def _grade_token(token: Column) -> Column:
    """Return the token's ``stratum`` (encoding and length bucket, two buckets per doubling) and p-value ``grade``."""

    def grade_for_encoding(encoding: Column) -> Column:
        stratum = concat_ws("/", encoding, floor(2 * log2(octet_length(token))))
        grade = _p_value_to_grade(
            let(randomness.run_randomness_tests(token, encoding), randomness.combined)
        )
        return struct(stratum.alias("stratum"), grade.alias("grade"))

    return let(randomness.infer_encoding(token), grade_for_encoding)


def _p_value_to_grade(p_value: Column) -> Column:
    grade = floor(-_GRADES_PER_DECADE * log10(p_value))
    return least(greatest(grade, lit(0)), lit(_MAX_GRADE)).cast("int")


def _max_p_value_for_grade(grade: Column) -> Column:
    return F.pow(10.0, -grade / _GRADES_PER_DECADE)
