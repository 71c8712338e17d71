SELECT code, family, count(*) OVER (PARTITION BY family) AS family_size FROM families
