-- The distinct scored cases with a known outcome and a score that is a probability.
SELECT DISTINCT ON (case_id) *,
       (prob_pos > 0.5)::INT AS pred,
       make_timestamp(epoch_us(scored_at))::DATE AS scored_on
FROM scored_cases
WHERE target IN (0, 1) AND NOT isnan(prob_pos) AND prob_pos BETWEEN 0 AND 1
