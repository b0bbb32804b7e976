"""Build and parse access-service principals as column expressions.

A principal is ``arn:aws:iam::<account>:<type>/<name>`` for the ``iam`` level or
``arn:aws:quicksight:<region>:<account>:<type>/<name>`` for ``quicksight``.
Types may contain a slash (``group/default``, ``role/team``), so parsing takes
the name after the *last* slash and the type between the last colon before it
and that slash.  Anything else (``IAM_ALLOWED_PRINCIPALS``, ``<acct>:saml-provider``)
does not parse and is reported by its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUICKSIGHT = "quicksight"
DEFAULT_REGION = "eu-west-1"

def is_parsed(principal: Column) -> Column:
    """True for principals that start with ``arn:`` and contain a slash."""
    return principal.startswith("arn:") & principal.contains("/")


def parse(principal: Column) -> dict[str, Column]:
    """Account, type, name and level of a principal (NULL parts when unparsed).

    The name follows the last slash; the type lies between the last colon before
    that slash and the slash; the account is the colon-separated field before
    the type; the level is the third colon-separated field.
    """
    ok = is_parsed(principal)
    name = F.substring_index(principal, "/", -1)
    before = F.substring(principal, F.lit(1), F.length(principal) - F.length(name) - 1)
    ptype = F.substring_index(before, ":", -1)
    before_type = F.substring(before, F.lit(1), F.length(before) - F.length(ptype) - 1)
    account = F.substring_index(before_type, ":", -1)
    level = F.try_element_at(F.split(principal, ":"), F.lit(3))
    return {
        "account": F.when(ok, account),
        "principal_type": F.when(ok, ptype),
        "principal_name": F.when(ok, name).otherwise(principal),
        "level": F.when(ok, level),
        "parsed": ok,
    }


def build(account: Column, principal_type: Column, principal_name: Column,
          level: Column, region: str = DEFAULT_REGION) -> Column:
    """Full principal text from its parts; the bare name when all other parts are NULL.

    Parts are used as given (untrimmed); a NULL part otherwise makes the result NULL.
    """
    qs = F.concat(F.lit(f"arn:aws:quicksight:{region}:"), account, F.lit(":"),
                  principal_type, F.lit("/"), principal_name)
    iam = F.concat(F.lit("arn:aws:iam::"), account, F.lit(":"), principal_type,
                   F.lit("/"), principal_name)
    bare = account.isNull() & principal_type.isNull() & level.isNull()
    return F.when(bare, principal_name).when(level == QUICKSIGHT, qs).otherwise(iam)
