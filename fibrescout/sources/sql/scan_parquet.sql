SELECT * FROM rollout_projects
