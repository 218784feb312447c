-- Closed stays without demographics, with the reason.
SELECT s.icustay_id, s.subject_id, s.hadm_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = s.hadm_id) THEN 'no_admission'
            WHEN NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = s.hadm_id
                                                       AND a.subject_id = s.subject_id) THEN 'subject_mismatch'
            ELSE 'no_patient' END AS reason
FROM icustays s
WHERE s.outtime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
                  WHERE a.hadm_id = s.hadm_id AND a.subject_id = s.subject_id)
