"""Declared schemas of the nine clinical tables.

Entity ids are 64-bit, item, ward and rank columns 32-bit, times are timestamps
without zone and text is kept exactly as delivered.  Schemas are always declared,
never inferred: inference would turn a code such as ``0010`` into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_L, _I, _S, _D, _T = LongType(), IntegerType(), StringType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("subject_id", _L), ("gender", _S), ("dob", _T), ("dod", _T), ("dod_hosp", _T),
    ("expire_flag", _I))

ADMISSIONS = _schema(
    ("hadm_id", _L), ("subject_id", _L), ("admittime", _T), ("dischtime", _T),
    ("admission_type", _S), ("insurance", _S), ("language", _S), ("religion", _S),
    ("marital_status", _S), ("ethnicity", _S), ("diagnosis", _S),
    ("hospital_expire_flag", _I))

ICUSTAYS = _schema(
    ("icustay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("dbsource", _S),
    ("first_careunit", _S), ("last_careunit", _S), ("first_wardid", _I),
    ("last_wardid", _I), ("intime", _T), ("outtime", _T), ("los", _D))

TRANSFERS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
    ("dbsource", _S), ("eventtype", _S), ("prev_careunit", _S), ("curr_careunit", _S),
    ("prev_wardid", _I), ("curr_wardid", _I), ("intime", _T), ("outtime", _T),
    ("los", _D))

DIAGNOSES_ICD = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I),
    ("icd9_code", _S))

D_ICD_DIAGNOSES = _schema(
    ("icd9_code", _S), ("short_title", _S), ("long_title", _S))

PRESCRIPTIONS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
    ("startdate", _T), ("enddate", _T), ("drug_type", _S), ("drug", _S),
    ("drug_name_generic", _S), ("prod_strength", _S), ("dose_val_rx", _S),
    ("dose_unit_rx", _S), ("route", _S))

CHARTEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
    ("itemid", _I), ("charttime", _T), ("storetime", _T), ("cgid", _I), ("value", _S),
    ("valuenum", _D), ("valueuom", _S), ("warning", _I), ("error", _I))

D_ITEMS = _schema(
    ("itemid", _I), ("label", _S), ("abbreviation", _S), ("dbsource", _S),
    ("linksto", _S), ("category", _S), ("unitname", _S), ("param_type", _S))

# Name -> declared schema, in load order.
TABLE_SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "transfers": TRANSFERS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "prescriptions": PRESCRIPTIONS,
    "chartevents": CHARTEVENTS,
    "d_items": D_ITEMS,
}
