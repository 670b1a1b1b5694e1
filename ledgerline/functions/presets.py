"""Domain constants of the food-benefit reporting datasets.

Every list here is a default: operators take them as parameters so another
programme can ship its own contract.
"""

from __future__ import annotations

# Region codes that belong in the processing fact (02 and 09 report jointly).
GOVERNED_REGIONS = ["01", "02/09", "03", "04", "05", "06", "07", "08", "10", "11"]

# Crosswalk region codes considered valid for a county.
COUNTY_REGION_CODES = ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11"]

# The joint reporting member and the region number it gets in the region dimension.
MERGED_REGION_CODE = "02/09"
MERGED_REGION_NUMBER = 12
MERGED_REGION_PARTS = ["02", "09"]

# Processing units that report timeliness but are not geographic regions.
NON_GEOGRAPHIC_UNITS = ["CCC", "DATA INT", "MEPD", "PERFORMANC", "ST OFFICE", "VIC"]

# Region values that raise a warning in the timeliness suite.
REGION_WATCH_LIST = ["CCC", "DATA INT", "MEPD", "PERFORMANC", "ST OFFICE", "VIC", "UNKNOWN"]

# Region whose counts may be blank without failing the required-field rule.
COUNT_EXEMPT_REGION = "MEPD"

# The two processing types; they are never pooled into one rate.
PROCESSING_TYPES = ["Applications", "Redeterminations"]
BENCHMARK_TYPE = "Applications"
BENCHMARK_RATE = 0.95

# Non-geographic eligibility rows, compared after stripping and upper-casing.
EXCLUDED_ENTITIES = ["STATE TOTAL", "STATE TOTAL1", "STATE TOTAL¹", "STATE OFFICE", "CALL CENTERS"]

# Prefix of the county cell that ends the data rows of an eligibility sheet.
SENTINEL_PREFIX = "State Total"

# Sheet name of eligibility workbooks, upper-cased with spaces removed.
CANONICAL_SHEET = "SNAPCNTYWEBDATA"

# Eligibility source headers (after whitespace normalisation) and their Silver names, in sheet order.
ELIGIBILITY_HEADERS = {
    "County Name": "county_name",
    "Number of Cases": "case_count",
    "Number of Eligible Individuals": "eligible_individual_count",
    "Individuals: Ages < 5": "eligible_under_5_count",
    "Individuals: Ages 5 - 17": "eligible_5_17_count",
    "Individuals: Ages 18 - 59": "eligible_18_59_count",
    "Individuals: Ages 60 - 64": "eligible_60_64_count",
    "Individuals: Ages 65 +": "eligible_65_plus_count",
    "Total SNAP Payments": "total_snap_payments",
    "Avg Payment / Case": "avg_payment_per_case",
}
ELIGIBILITY_COLUMNS = list(ELIGIBILITY_HEADERS.values())
COUNT_COLUMNS = ELIGIBILITY_COLUMNS[1:8]
AGE_BAND_COLUMNS = ELIGIBILITY_COLUMNS[3:8]
AGE_BANDS = ["under_5", "5_17", "18_59", "60_64", "65_plus"]
REQUIRED_MEASURES = ["case_count", "eligible_individual_count", "total_snap_payments"]

# Timeliness table header and the section titles that open each table.
TIMELINESS_HEADER = ["Region", "Disposed", "Timely", "Percent"]
SECTION_TITLES = {
    "SNAP FOOD BENEFITS APPLICATIONS": "Applications",
    "SNAP FOOD BENEFITS REDETERMINATIONS": "Redeterminations",
}
LAYOUT_MARKERS = ["TIMELINESS", "APPLICATIONS", "REDETERMINATIONS"]
LAYOUT_HEADER_WORDS = ["REGION", "DISPOSED", "TIMELY", "PERCENT"]

# Tolerance between a reported percent and timely / disposed.
RATE_TOLERANCE = 0.00005

# Health checks of one monitoring run.
EXPECTED_CHECKS = [
    "ELIGIBILITY_MONTH_ARRIVAL",
    "TIMELINESS_MONTH_ARRIVAL",
    "ELIGIBILITY_COUNTY_COMPLETENESS",
    "TIMELINESS_REGION_TYPE_COMPLETENESS",
    "CASELOAD_VOLUME_ANOMALY",
    "CASELOAD_COUNTY_FK_INTEGRITY",
    "APPLICATION_TIMELINESS_ANOMALY",
]
MONITOR_STATUSES = ["PASS", "WARN", "FAIL"]
MONITOR_SEVERITIES = ["INFO", "MEDIUM", "HIGH"]
SEVERITY_OF = {"PASS": "INFO", "WARN": "MEDIUM", "FAIL": "HIGH"}
EXPECTED_REGION_TYPE_COMBOS = 20
VOLUME_ANOMALY_THRESHOLD = 0.25
RATE_ANOMALY_THRESHOLD = 0.10
ANOMALY_LOOKBACK_MONTHS = 3

# Rule names and levels of the two validation suites.
ELIGIBILITY_RULES = [
    "County Name Required",
    "report_month Required",
    "Required Numeric Fields",
    "Non-negative Numeric Values",
    "Valid Reporting Entity",
]
TIMELINESS_RULES = [
    ("Timeliness Required Fields", "FAIL"),
    ("Timeliness Source Percent Warning", "WARNING"),
    ("Timeliness Non-negative Counts", "FAIL"),
    ("Timeliness Count Relationship", "FAIL"),
    ("Timeliness Zero Denominator Rule", "FAIL"),
    ("Timeliness Processing Type", "FAIL"),
    ("Timeliness Region Warning", "WARNING"),
    ("Timeliness Source Percent Reconciliation", "FAIL"),
    ("Timeliness Grain Uniqueness", "FAIL"),
    ("Timeliness Total Reconciliation", "PROFILE"),
]
