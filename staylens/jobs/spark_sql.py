"""Example of caller-supplied Spark SQL over the registered tables."""

# Hospital stays with what is known at the desk: no ids, one row per admission.
HOSPITAL_STAYS_SQL = """
SELECT CAST(ROUND(CAST(CAST(adm.dischtime - adm.admittime AS BIGINT) AS DECIMAL(20, 0)) / 3600, 2) AS DOUBLE)
           AS hospital_hours,
       YEAR(adm.admittime) - YEAR(person.dob) AS age,
       codes.code_rows,
       adm.insurance,
       adm.marital_status
FROM admissions AS adm
LEFT JOIN patients AS person USING (subject_id)
LEFT JOIN (SELECT hadm_id, COUNT(*) AS code_rows FROM diagnoses_icd GROUP BY hadm_id) AS codes USING (hadm_id)
"""
