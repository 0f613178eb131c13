SELECT DISTINCT campaign_cd, campaign_nm FROM campaigns
