{cohort}
SELECT origin FROM cohort
