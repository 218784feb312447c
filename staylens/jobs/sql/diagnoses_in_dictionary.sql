-- Diagnosis rows paired with each dictionary row of the same exact code.
SELECT di.row_id, di.subject_id, di.hadm_id, di.seq_num, di.icd9_code
FROM diagnoses_icd di JOIN d_icd_diagnoses d ON di.icd9_code = d.icd9_code
