"""Label rules of the silver layer, stated as data.

Each rule list is tested left to right; the first comparison that holds gives
the label and a value that matches none (NULL included) gets the default.
"""

from __future__ import annotations

# tenure_months -> tenure_bucket
TENURE_RULES = [("<", 6, "0-6 months"), ("<", 12, "6-12 months"), ("<", 24, "1-2 years"), ("<", 36, "2-3 years")]
TENURE_DEFAULT = "3+ years"
# Presentation order of the tenure buckets, shortest first.
TENURE_ORDER = ["0-6 months", "6-12 months", "1-2 years", "2-3 years", "3+ years"]

# age -> age_group
AGE_RULES = [("<", 65, "Under 65"), ("<", 75, "65-74"), ("<", 85, "75-84")]
AGE_DEFAULT = "85+"

# claim_amount -> claim_amount_category
CLAIM_AMOUNT_RULES = [("<", 100, "Low (<$100)"), ("<", 1000, "Medium ($100-$1K)"), ("<", 10000, "High ($1K-$10K)")]
CLAIM_AMOUNT_DEFAULT = "Very High (>$10K)"

# session_duration_seconds -> session_category
SESSION_RULES = [("<", 60, "Quick (<1 min)"), ("<", 300, "Normal (1-5 min)"), ("<", 600, "Long (5-10 min)")]
SESSION_DEFAULT = "Very Long (>10 min)"

# handle_time_minutes -> handle_time_category
HANDLE_TIME_RULES = [("<", 5, "Quick (<5 min)"), ("<", 10, "Normal (5-10 min)"), ("<", 20, "Long (10-20 min)")]
HANDLE_TIME_DEFAULT = "Very Long (>20 min)"

# nps_score -> nps_category
NPS_RULES = [(">=", 9, "Promoter"), (">=", 7, "Passive")]
NPS_DEFAULT = "Detractor"

# csat_score -> csat_category
CSAT_RULES = [(">=", 4, "Satisfied"), (">=", 3, "Neutral")]
CSAT_DEFAULT = "Dissatisfied"

# effort_score -> effort_category (lower effort is better)
EFFORT_RULES = [("<=", 2, "Low Effort"), ("<=", 4, "Medium Effort")]
EFFORT_DEFAULT = "High Effort"

# copay_amount -> copay_category
COPAY_RULES = [("<", 10, "Low (<$10)"), ("<", 25, "Medium ($10-$25)"), ("<", 50, "High ($25-$50)")]
COPAY_DEFAULT = "Very High (>$50)"

# days_supply -> supply_category
SUPPLY_RULES = [("=", 30, "30-day"), ("=", 60, "60-day"), ("=", 90, "90-day")]
SUPPLY_DEFAULT = "Other"

# premium_amount -> premium_category
PREMIUM_RULES = [("=", 0, "Zero Premium"), ("<", 100, "Low (<$100)"), ("<", 200, "Medium ($100-$200)")]
PREMIUM_DEFAULT = "High (>$200)"

# Digital interaction types that carry the most value when they succeed.
HIGH_VALUE_INTERACTIONS = ["bill_pay", "id_card_download", "claims_check"]
# Cleaned digital outcomes that count as a failed attempt.
FAILED_OUTCOMES = ["failure", "abandoned"]
# Sentiment labels a call may carry after cleaning.
SENTIMENTS = ["positive", "neutral", "negative"]

# Status grades of the daily KPIs: (ALERT above, WATCH above) or, for digital
# success where higher is better, (ALERT below, WATCH below).
REPEAT_GRADES = (25.0, 20.0)
NEGATIVE_GRADES = (35.0, 25.0)
DIGITAL_SUCCESS_GRADES = (70.0, 80.0)
