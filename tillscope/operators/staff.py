"""Identify internal staff orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillscope.functions.measures import sorted_set
from tillscope.functions.text import strip
from tillscope.scaling.joins import lookup_table_with_metrics, skew_join

MAX_INLINE_RULES = 200


@dataclass(frozen=True)
class StaffRules:
    """Literal, case-sensitive match rules that identify staff emails and shipping streets.

    The per-row cost of exact matching is independent of the rule count: small rule sets are inlined in the query plan,
    and larger ones use a lookup join. Only the substring rules, which cover a few domains, are evaluated one by one.

    Attributes:
        rules: The distinct (`rule_kind`, `match_text`) pairs, held as a DataFrame for large rule sets.
        email_contains: The substrings to match in emails.
    """

    rules: DataFrame | tuple[tuple[str, str], ...] = ()
    email_contains: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, rules: DataFrame) -> "StaffRules":
        """Load `email_contains`, `email_equals` and `street_equals` rules. Other rule kinds are ignored."""
        rules = rules.select("rule_kind", "match_text").dropna()
        if len(first_rules := rules.head(MAX_INLINE_RULES + 1)) <= MAX_INLINE_RULES:
            inline_rules = tuple(sorted(set(map(tuple, first_rules))))
            return cls(
                inline_rules,
                tuple(text for kind, text in inline_rules if kind == "email_contains"),
            )
        substrings = sorted_set(
            when(col("rule_kind") == "email_contains", col("match_text"))
        )
        rules_lookup, metrics = lookup_table_with_metrics(
            rules.distinct(), substrings=substrings
        )
        return cls(rules_lookup, tuple(metrics["substrings"]))

    def mark_emails(self, df: DataFrame) -> DataFrame:
        """Add a non-null `is_staff_email` flag that is true when the trimmed `email` matches a staff rule."""
        trimmed = strip(col("email"))
        flagged = self._mark_equal(df, trimmed, "email_equals", "is_staff_email")
        # Trimming is expensive, so check the raw email first: the trimmed value can only match if the raw one does.
        matches = (
            when(col("email").contains(text) & trimmed.contains(text), True)
            for text in self.email_contains
        )
        return flagged.withColumn(
            "is_staff_email", coalesce(*matches, "is_staff_email")
        )

    def mark_streets(self, df: DataFrame) -> DataFrame:
        """Add a non-null `is_staff_street` flag that is true when the row's own `shipping_street` matches a rule."""
        return self._mark_equal(
            df, col("shipping_street"), "street_equals", "is_staff_street"
        )

    def _mark_equal(
        self, df: DataFrame, value: Column, kind: str, flag_name: str
    ) -> DataFrame:
        if not isinstance(self.rules, DataFrame):
            match_texts = [
                match_text for rule_kind, match_text in self.rules if rule_kind == kind
            ]
            return df.withColumn(
                flag_name,
                value.isin(match_texts).eqNullSafe(True) if match_texts else lit(False),
            )
        rules_lookup = self.rules.filter(col("rule_kind") == kind).select(
            "match_text", lit(True).alias(flag_name)
        )
        flagged = skew_join(
            df.withColumn("match_text", value), rules_lookup, "match_text", "left"
        ).drop("match_text")
        return flagged.withColumn(flag_name, col(flag_name).isNotNull())


EMPTY_STAFF_RULES = StaffRules()
