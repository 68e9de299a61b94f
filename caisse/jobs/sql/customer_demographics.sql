-- Customers by normalized gender code and age band.
SELECT sexe, age_band, COUNT(*) AS n_customers FROM (
    SELECT CASE WHEN upper(trim(sexe)) IN ('H', 'F', 'AUTRE') THEN upper(trim(sexe)) ELSE 'INCONNU' END AS sexe,
           CASE WHEN date_naissance IS NULL THEN '?'
                WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
                WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
                ELSE '65+' END AS age_band
    FROM (SELECT *, 2025 - year(date_naissance)
                    - CASE WHEN 12 < month(date_naissance) OR (month(date_naissance) = 12 AND 1 < day(date_naissance))
                           THEN 1 ELSE 0 END AS age FROM client)
) GROUP BY 1, 2
