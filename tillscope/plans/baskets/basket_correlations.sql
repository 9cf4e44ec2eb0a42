SELECT ind_item, ind_count, dep_item, cross_count, confidence FROM level_rules WHERE hierarchy_level = 'hier1_type'
