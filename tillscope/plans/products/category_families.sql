-- The product family of each category that has one.
SELECT * FROM (
    VALUES ('SUNSCREEN', 'SUNPROTECTION'), ('MOISTURIZER', 'DRYNESS'), ('LOTION', 'DRYNESS'),
        ('BODYWASH', 'CLEANSING'), ('CLEANSER', 'CLEANSING'), ('SCRUB', 'CLEANSING'), ('BUNDLE', 'BUNDLE')
) AS families(category, family)
