-- French postal abbreviations of street types, and the words they stand for.
SELECT * FROM (VALUES
    ('ALL', 'ALLEE'), ('AV', 'AVENUE'), ('AVE', 'AVENUE'), ('BD', 'BOULEVARD'), ('BLVD', 'BOULEVARD'),
    ('CAR', 'CARREFOUR'), ('CHE', 'CHEMIN'), ('CHS', 'CHAUSSEE'), ('COR', 'CORNICHE'), ('CRS', 'COURS'),
    ('DOM', 'DOMAINE'), ('DSC', 'DESCENTE'), ('ECA', 'ECART'), ('ESP', 'ESPLANADE'), ('FG', 'FAUBOURG'),
    ('GR', 'GRANDE RUE'), ('HAM', 'HAMEAU'), ('HLE', 'HALLE'), ('IMP', 'IMPASSE'), ('LD', 'LIEU DIT'),
    ('LOT', 'LOTISSEMENT'), ('MAR', 'MARCHE'), ('MTE', 'MONTEE'), ('PAS', 'PASSAGE'), ('PL', 'PLACE'),
    ('PLN', 'PLAINE'), ('PLT', 'PLATEAU'), ('PRO', 'PROMENADE'), ('PRV', 'PARVIS'), ('QUA', 'QUARTIER'),
    ('RES', 'RESIDENCE'), ('RLE', 'RUELLE'), ('ROC', 'ROCADE'), ('RPT', 'ROND POINT'), ('RTE', 'ROUTE'),
    ('SEN', 'SENTIER'), ('SQ', 'SQUARE'), ('TPL', 'TERRE PLEIN'), ('TRA', 'TRAVERSE'), ('VLA', 'VILLA'),
    ('VLGE', 'VILLAGE'), ('VOI', 'VOIE'), ('ZA', 'ZONE ARTISANALE'), ('ZI', 'ZONE INDUSTRIELLE')
) AS words (abbreviation, word)
