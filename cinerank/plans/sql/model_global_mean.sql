WITH
-- include: _effects
SELECT mu.mu, sqrt(avg(power(mu.mu - t.rating, 2))) AS rmse
FROM model_rows t CROSS JOIN mu WHERE t.split = 'test' GROUP BY mu.mu
