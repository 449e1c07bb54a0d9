WITH
-- include: _features_all
SELECT * FROM features
