SELECT * FROM (VALUES ('steward', 'flower lab'), ('note', 'it''s "checked" daily'), ('label', 'Blüte ✓')) AS p(property, value)
