"""The late-stage industry screen and registration on hand-built studies."""

import datetime as dt

from sponsorpulse.operators import sponsors
from sponsorpulse.sources.tables import SPONSORS_SCHEMA

D = dt.date

# Made-up studies for the test: (id, sponsor, phase, status, class, last update).
STUDIES = [
    ("NCT00000001", "Acme Inc", "Phase 3", "Completed", "INDUSTRY", D(2024, 9, 30)),            # boundary: kept
    ("NCT00000002", "Acme Inc", "Phase 2/Phase 3", "Active, not recruiting", "INDUSTRY", D(2025, 3, 1)),  # later: kept
    ("NCT00000003", "Acme Inc ", "Phase 3", "Completed", "INDUSTRY", D(2024, 10, 1)),           # trailing space: another sponsor
    ("NCT00000004", "Early Co", "Phase 3", "Completed", "INDUSTRY", D(2024, 9, 29)),            # too old
    ("NCT00000005", "Case Co", "phase 3", "Completed", "INDUSTRY", D(2024, 12, 1)),             # case differs
    ("NCT00000006", "Space Co", "Phase 3 ", "Completed", "INDUSTRY", D(2024, 12, 1)),           # trailing space
    ("NCT00000007", "Status Co", "Phase 3", "COMPLETED", "INDUSTRY", D(2024, 12, 1)),           # status case
    ("NCT00000008", "Class Co", "Phase 3", "Completed", "Industry", D(2024, 12, 1)),            # class case
    ("NCT00000009", "[Redacted]", "Phase 3", "Completed", "INDUSTRY", D(2024, 12, 1)),
    ("NCT00000010", None, "Phase 3", "Completed", "INDUSTRY", D(2024, 12, 1)),
    ("NCT00000011", "Null Date Co", "Phase 3", "Completed", "INDUSTRY", None),
    ("NCT00000012", "Ácme Labs", "Phase 3", "Completed", "INDUSTRY", D(2024, 11, 1)),           # accents kept
    ("NCT00000013", "Other Co", "Phase 3", "Completed", "OTHER", D(2024, 12, 1)),
]
SCHEMA = "nct_id string, source string, phase string, overall_status string, source_class string, last_update_submitted_date date"


def test_screen_is_byte_exact_with_month_end_clamp(spark):
    studies = spark.createDataFrame(STUDIES, SCHEMA)
    kept = sorted(r.nct_id for r in sponsors.late_stage_industry_studies(studies, D(2024, 12, 31)).collect())
    assert kept == ["NCT00000001", "NCT00000002", "NCT00000003", "NCT00000012"]
    cohort = sorted(r.nct_source_name for r in sponsors.sponsor_cohort(studies, D(2024, 12, 31)).collect())
    assert cohort == ["Acme Inc", "Acme Inc ", "Ácme Labs"]


def test_registration_continues_keys_in_byte_order(spark):
    studies = spark.createDataFrame(STUDIES, SCHEMA)
    cohort = sponsors.sponsor_cohort(studies, D(2024, 12, 31))
    dim = spark.createDataFrame(
        [(7, None, None, None, None, None, None, None, None, D(2024, 1, 1), D(2024, 1, 1), "Acme Inc", '"Acme Inc"')],
        SPONSORS_SCHEMA,
    )
    new = sponsors.new_sponsor_names(cohort, dim)
    rows = sorted(sponsors.registration_rows(new, dim, D(2024, 12, 31)).collect(), key=lambda r: r.figi_primary_key)
    # "Acme Inc " sorts before "Ácme Labs" in UTF-8 byte order; the closed "Acme Inc" counts as present.
    assert [(r.figi_primary_key, r.nct_source_name) for r in rows] == [(8, "Acme Inc "), (9, "Ácme Labs")]
    assert all(r.start_date == D(2024, 12, 31) and r.linkedin_source_name is None and r.end_date is None for r in rows)
