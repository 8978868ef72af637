"""The screening rules as column expressions.

A purchase is judged against its account in a fixed order: a remote in-store
purchase by a holder not travelling, then an online purchase billed to another zip
code, then the credit limit (which depends on earlier approvals and lives in
``operators.authorize``). The first two need no balance, so they are computed for
all rows at once before the ordered pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeguard.functions.values import zip_gap
from swipeguard.schemas import BAD_ZIPCODE, REMOTE_LOCAL, WRONG_BILLING

# Largest zip-code gap an in-store purchase may have before it counts as remote.
DEFAULT_ZIP_GAP_THRESHOLD = 10000


def in_store(is_local: Column) -> Column:
    """Only the exact text YES is an in-store purchase; anything else is online."""
    return F.coalesce(is_local == F.lit("YES"), F.lit(False))


def not_traveling(is_traveling: Column) -> Column:
    """The remote rule applies only when the travel flag is exactly NO."""
    return F.coalesce(is_traveling == F.lit("NO"), F.lit(False))


def is_remote(is_local: Column, home_zip: Column, local_zip: Column, is_traveling: Column,
              threshold: int = DEFAULT_ZIP_GAP_THRESHOLD) -> Column:
    gap = zip_gap(home_zip, local_zip)
    return in_store(is_local) & F.coalesce(gap > F.lit(threshold), F.lit(False)) & not_traveling(is_traveling)


def is_billing_mismatch(is_local: Column, home_zip: Column, billing_zip: Column) -> Column:
    """Online purchase whose billing zip differs from home as exact text (nulls equal)."""
    return ~in_store(is_local) & ~billing_zip.eqNullSafe(home_zip)


def zip_verdict(is_local: Column, home_zip: Column, local_zip: Column, billing_zip: Column,
                is_traveling: Column, threshold: int = DEFAULT_ZIP_GAP_THRESHOLD,
                flag_unusable: bool = True) -> Column:
    """The balance-free verdict: remote local, wrong billing, bad_zipcode or null.

    With ``flag_unusable`` false, an in-store purchase whose zip codes cannot be
    compared gets null instead of bad_zipcode.
    """
    gap = zip_gap(home_zip, local_zip)
    local = in_store(is_local)
    remote = local & F.coalesce(gap > F.lit(threshold), F.lit(False)) & not_traveling(is_traveling)
    verdict = F.when(local & gap.isNull(), F.lit(BAD_ZIPCODE)) if flag_unusable else None
    verdict = (F.when(remote, F.lit(REMOTE_LOCAL)) if verdict is None
               else verdict.when(remote, F.lit(REMOTE_LOCAL)))
    return verdict.when(~local & ~billing_zip.eqNullSafe(home_zip), F.lit(WRONG_BILLING))


def zip_unusable(is_local: Column, home_zip: Column, local_zip: Column) -> Column:
    """In-store purchase whose zip gap cannot be computed."""
    return in_store(is_local) & zip_gap(home_zip, local_zip).isNull()
