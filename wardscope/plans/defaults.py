"""Default parameters of the analyses; every analysis takes them as arguments."""

# Drug whose orders define anchor admissions and exposure (case-sensitive substring).
DRUG = "Simvastatin"
# Patient profiled by the single-patient reports.
SUBJECT_ID = 3
# Calendar-age range of the cohort, inclusive.
AGE_RANGE = (60, 65)
# ICD-9 code family of cardiac devices (prefix of icd9_code).
CODE_PREFIX = "V450"
# Hours a death may fall before an ICU stay starts or after it ends.
TOLERANCE_HOURS = 6.0
# Highest diagnosis priority (seq_num) listed for ICU deaths.
MAX_PRIORITY = 3
# Care units whose name contains this text are not ICUs (newborn wards).
EXCLUDE_UNIT = "NWARD"
# Label of the overall row in unit comparisons.
TOTAL_LABEL = "All ICUs"
# Item category of the bedside vital signs.
VITAL_CATEGORY = "Routine Vital Signs"
# The eight bedside vital-sign items.
VITAL_ITEMIDS = (220045, 220050, 220051, 220179, 220180, 220210, 220277, 223761)
# Plot panels of the vital signs: panel label -> item ids.
VITAL_PANELS = {
    "Heart Rate": (220045,),
    "Blood Pressure": (220050, 220051, 220179, 220180),
    "Oxygen Saturation": (220277,),
    "Temperature": (223761,),
    "Respiratory Rate": (220210,),
}
# Hours since the first measurement shown in the vital-sign panels, inclusive.
HOURS_RANGE = (0.0, 65.0)
# Care units shown in the long unit comparison.
UNITS = ("SICU", "NICU", "CSRU", "MICU", "TSICU", "CCU")
# Days shown in the long unit comparison, inclusive; other values are censored.
DAYS_RANGE = (0.0, 11.0)
# Report labels of the four comparison groups, in column order.
GROUP_LABELS = {
    "mean_icustay_per_admission": "All Patients",
    "cd_and_age_avg_icustay_per_admission": "60-65 yrs & Cardiac Device",
    "simvastatin_avg_icustay_per_admission":
        "Purple Criteria & Simvastatin Treatment During Visit",
    "no_simvastatin_avg_icustay_per_admission":
        "Purple Criteria & NO Simvastatin Treatment During Visit",
}
# Rounding of report tables: decimals, halves to even.
DIGITS = 2
# Stored ICU length disagreeing with the timestamps by more than this many days.
LOS_GAP_DAYS = 0.001
# Separator between the care units of a path.
PATH_SEP = " > "
