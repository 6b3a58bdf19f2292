-- The providers, once per combination of wallet and id.
SELECT * EXCLUDE (namespace) FROM namespace_providers WHERE namespace = 'grid'
