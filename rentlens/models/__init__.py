"""Price models: the feature recipe, regressors, linear SVR and classifier."""
