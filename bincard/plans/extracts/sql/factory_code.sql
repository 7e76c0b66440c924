SELECT *, CASE WHEN length(trim(model_type, ' ')) >= 3 THEN left(trim(model_type, ' '), 3) END AS factory
FROM models
