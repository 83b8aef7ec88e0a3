"""Usage rating and bill auditing on Apache Spark.

The package prices metered electricity usage against effective-dated tariffs in
exact decimal arithmetic, reconciles the result with what a billing system
charged, diagnoses each discrepancy, measures the effect of a tariff change and
reports accuracy and exposure, with data-quality gates between the stages.

Every job is a ``DataFrame -> DataFrame`` function; only the publishing plans
in :mod:`wattaudit.plans` and the streams in :mod:`wattaudit.streaming` write.
"""

from wattaudit.config import AuditRules, DEFAULT_RULES

__all__ = ["AuditRules", "DEFAULT_RULES"]
