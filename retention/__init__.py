"""Subscription-retention analytics on Spark.

Turns payment, purchase, onboarding and profile tables into leakage-safe
per-user features, splits users into time-ordered cohorts, trains and
compares churn classifiers, tunes class decision rules, tests churn drivers
with false-discovery control, profiles errors and drift, and recommends an
action for every scored user.  Every step is a DataFrame job.
"""

__all__ = ["config"]
