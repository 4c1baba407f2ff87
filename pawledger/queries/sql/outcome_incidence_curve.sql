-- Each day's drop of the survival curve is shared among that day's departures.
-- uses: stay_survival_curve, visits
WITH drops AS (
    SELECT *, lag(still_in_care, 1, 1) OVER (PARTITION BY animal_type ORDER BY stay_days) / at_risk AS share
    FROM stay_survival_curve
)
SELECT DISTINCT d.animal_type, stay_days, still_in_care,
    sum(if(outcome_category = 'Adoption', share, 0)) OVER so_far AS adoption,
    sum(if(outcome_category = 'Transfer', share, 0)) OVER so_far AS transfer,
    sum(if(outcome_category = 'Return to Owner', share, 0)) OVER so_far AS return_to_owner,
    sum(if(outcome_category = 'Euthanasia', share, 0)) OVER so_far AS euthanasia,
    sum(if(outcome_category = 'Died', share, 0)) OVER so_far AS died,
    sum(if(outcome_category = 'Other', share, 0)) OVER so_far AS other
FROM drops AS d LEFT JOIN visits AS v ON v.animal_type = d.animal_type AND length_of_stay_days = stay_days
WINDOW so_far AS (PARTITION BY d.animal_type ORDER BY stay_days)
