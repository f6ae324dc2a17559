"""Masking of tagged personal data by role.

A masking policy maps a role to a rule per tagged column. Rules are column
expressions (partial reveal, salted hash, NULL or clear), so masking is one
projection that stays inside generated code. A role without rules gets NULL in
every tagged column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]


def first_char(c: Column) -> Column:
    """First character (code point) followed by ``***``."""
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("***")))


def email_domain(c: Column) -> Column:
    """``***@`` and the text after the last ``@``; ``***`` without an ``@``."""
    return F.when(c.isNotNull(),
                  F.when(c.contains("@"), F.concat(F.lit("***@"), F.substring_index(c, "@", -1)))
                  .otherwise(F.lit("***")))


def last_four(c: Column) -> Column:
    """``***`` followed by the last four characters."""
    return F.when(c.isNotNull(), F.concat(F.lit("***"), F.substring(c, -4, 4)))


def hidden(c: Column) -> Column:
    """Always NULL."""
    return F.lit(None).cast("string")


def salted_hash(salt: str) -> Rule:
    """SHA-256 of salt and value: joinable, not reversible without the salt."""
    def rule(c: Column) -> Column:
        return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), c), 256))
    return rule


def clear(c: Column) -> Column:
    """The value unchanged."""
    return c


#: Tagged personal columns of the customer dimension.
CUSTOMER_PII = ("first_name", "last_name", "email", "phone", "address_line_1", "address_line_2")

#: Masking rules for analysts: names and contact partly revealed, address hidden.
ANALYST_RULES: dict[str, Rule] = {
    "first_name": first_char, "last_name": first_char, "email": email_domain,
    "phone": last_four, "address_line_1": hidden, "address_line_2": hidden,
}


def customer_policy(salt: str) -> dict[str, dict[str, Rule]]:
    """Masking policy of the customer dimension.

    Analysts see partial values; data scientists see salted hashes, which
    still join and count distinct; administrators see values in clear.
    """
    return {
        "ANALYST": ANALYST_RULES,
        "DATA_SCIENTIST": {c: salted_hash(salt) for c in CUSTOMER_PII},
        "ADMIN": {c: clear for c in CUSTOMER_PII},
    }


def mask_pii(df: DataFrame, tagged: Sequence[str],
             policy: Mapping[str, Mapping[str, Rule]], role: str) -> DataFrame:
    """``df`` with each tagged column replaced by the role's rule (NULL without one)."""
    rules = policy.get(role, {})
    return df.withColumns({c: rules.get(c, hidden)(F.col(c)).cast(df.schema[c].dataType)
                           for c in tagged})
