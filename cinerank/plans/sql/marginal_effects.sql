WITH
-- include: _marginal
SELECT feature, level, effect, n FROM marginal
