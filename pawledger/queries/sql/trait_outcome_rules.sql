-- Each bit of a mask says whether a pattern fixes one of the traits.
-- uses: fact_animal
WITH patterns AS (
    SELECT
        {
            animal_type: if(mask & 1 > 0, animal_type, NULL),
            intake_type: if(mask & 2 > 0, intake_type, NULL),
            intake_condition: if(mask & 4 > 0, intake_condition, NULL),
            age_group: if(mask & 8 > 0, age_group, NULL),
            has_name: if(mask & 16 > 0, has_name, NULL),
            primary_breed: if(mask & 32 > 0, primary_breed, NULL)
        } AS fixed,
        outcome_category,
        count(*) AS hit_count
    FROM fact_animal, range(1, 64) AS masks (mask)
    WHERE bit_count(mask) <= 3 AND mask & (
        (animal_type IS NULL)::INT + 2 * (intake_type IS NULL)::INT + 4 * (intake_condition IS NULL)::INT
        + 32 * (primary_breed IS NULL)::INT) = 0
    GROUP BY ALL
), counted AS (
    SELECT *, sum(hit_count) OVER (PARTITION BY fixed)::BIGINT AS pattern_count,
        (SELECT count(*) FROM fact_animal) AS animals,
        (SELECT count(*) FROM fact_animal AS f WHERE f.outcome_category = p.outcome_category) AS category_count
    FROM patterns AS p
)
SELECT fixed.*, outcome_category, pattern_count, hit_count, hit_count / pattern_count AS confidence,
    confidence / (category_count / animals) AS lift
FROM counted WHERE 200 * hit_count >= animals AND 2 * hit_count * animals >= 3 * pattern_count * category_count
