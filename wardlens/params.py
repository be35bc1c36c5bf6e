"""Default parameters of the jobs: limits, weights, keyword lists, calendar base."""

from __future__ import annotations

import datetime as dt

# Month axis of the forecasts: January of BASE_YEAR is period 1.
BASE_YEAR = 2024
FORECAST_HORIZON = 6

# Finance risk classes (strict comparisons).
RISK_MARGIN_LIMIT = 0.16
RISK_GOV_LIMIT = 0.12
RISK_WATCH_LIMIT = 0.18
EQUIPMENT_LIMIT = 1_000_000

# Forecast risk flags, in the order they are tested.
FLAG_COST_OUTPACES = "At Risk: costs growing faster than revenue"
FLAG_NET_LOSS = "At Risk: forecast net loss"
FLAG_HEALTHY = "Healthy trend"

# Service limits in minutes (strict: a value equal to the limit is no breach).
WAIT_LIMIT_MINUTES = 30
DELAY_LIMIT_MINUTES = 60
FOUR_HOUR_LIMIT_MINUTES = 240
FOUR_HOUR_TARGET_PCT = 95.0

# Hourly occupancy: a visit with no discharge event counts as present for this
# many hours after its arrival. A known discharge always ends the stay.
OCCUPANCY_MAX_STAY_HOURS = 24

# Breach streaks: a site-day is over when more than this share (percent) of
# its measured waits breach the wait limit.
BREACH_STREAK_LIMIT_PCT = 20.0

# Mortality risk score weights: per acuity point, ICU, emergency, delay over the limit.
SCORE_SEVERITY_WEIGHT = 1.2
SCORE_ICU_WEIGHT = 3.0
SCORE_EMERGENCY_WEIGHT = 2.0
SCORE_DELAY_WEIGHT = 1.5

# Clinical keyword lists matched as lower-case substrings of the triage note.
CARDIAC_KEYWORDS = ("chest pain", "palpitations", "cold sweats", "shortness of breath")
RESPIRATORY_KEYWORDS = ("cough", "wheezing", "congestion", "shortness of breath")
ABDOMINAL_KEYWORDS = ("abdominal pain", "nausea", "cramping", "vomiting")
CLINICAL_KEYWORDS = {
    "cardiac": CARDIAC_KEYWORDS,
    "respiratory": RESPIRATORY_KEYWORDS,
    "abdominal": ABDOMINAL_KEYWORDS,
}

# Critical alert rules: (metric, direction, limit).
ALERT_RULES = (
    ("avg_wait_minutes", "above", 30.0),
    ("avg_delay_minutes", "above", 60.0),
    ("avg_satisfaction", "below", 50.0),
    ("mortality_rate", "above", 0.05),
)

# Approximate distinct patients: a sketch has 2 to this power registers.
DISTINCT_SKETCH_BITS = 14

DEVIATION_THRESHOLD_PCT = 20.0
HIGH_RISK_AUDIT_SIZE = 20
FREQUENT_ATTENDER_MIN_VISITS = 4
RETENTION_MAX_OFFSET = 3
READMISSION_DAYS = 30
WINTER_MONTHS = (12, 1, 2)

# Buckets of the written clean visit table (clustered by visit_id): None
# takes the session's shuffle partition count, which is sized to the cluster.
VISIT_BUCKETS = None

# Independent outputs of one refresh job written at the same time.
CONCURRENT_WRITES = 4

# Incremental merge of the visit log: width of a load batch, and how many
# batches one commit merges.
MERGE_BATCH_WIDTH = "1 day"
MERGE_COMMIT_BATCHES = 100

# Monthly figures are first reported this long after the month's end.
REPORT_DELAY = "7 days"

# Crowding is counted per site in time slices of this length.
CROWDING_SLICE_MINUTES = 360

# Visits before this time (UTC) train the satisfaction model, later ones are scored.
SATISFACTION_CUT = dt.datetime(2025, 4, 1)

# Visits before this time (UTC) train the readmission model, later ones are scored.
READMISSION_CUT = dt.datetime(2025, 3, 1)

# A site's mortality stands out when it is this many chance spreads off the expected one.
MORTALITY_SPREADS = 3.0

# Action cards: mortality beyond this multiple of the network's calls for intervention.
INTERVENTION_MULTIPLE = 2

# Labels and buckets of the acuity in the star schema.
SEVERITY_LABELS = {1: "Low", 2: "Medium", 3: "Urgent", 4: "Resus"}
SEVERITY_BUCKETS = {1: "Lower", 2: "Lower", 3: "High", 4: "High"}

# Live alerts: limits from rooming to treatment, how late events may reach the
# stream and still count, and the span of the panel's windows.
UNTREATED_LIMIT = dt.timedelta(minutes=45)
CARDIAC_LIMIT = dt.timedelta(minutes=20)
CARDIAC_MIN_SEVERITY = 3
STREAM_LATENESS = dt.timedelta(hours=1)
PANEL_WINDOW = dt.timedelta(hours=1)
