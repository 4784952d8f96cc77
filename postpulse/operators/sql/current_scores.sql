-- The margin and sentiment of each text under the current model.
SELECT text AS tweet, margin, sentiment FROM model_scores WHERE model_name = 'current'
