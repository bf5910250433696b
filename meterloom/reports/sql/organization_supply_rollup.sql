-- What lies at or beneath every organization.
SELECT ancestor AS organization_id, count(DISTINCT node) AS n_organizations,
    count(DISTINCT username) AS n_accounts, count(DISTINCT cups) AS n_supplies
FROM ${organization_lineage}
LEFT JOIN ${held_sources} USING (node)
LEFT JOIN supplies ON account = username
GROUP BY ancestor
